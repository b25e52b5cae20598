"""DuckDB SQL reference queries for the pricing jobs, run against views named after the input tables."""

from strikemood.functions.black_scholes import TAIL_DENOMINATOR, TAIL_NUMERATOR
from strikemood.plans.features_sql import ENRICHED_QUOTES
from strikemood.plans.preparation_sql import SAMPLES_WITH_TRAIN_SPLIT
from strikemood.study import BASE_FEATURES, LABEL

_HAS_VALID_INPUTS = (
    "spot > 0 AND strike > 0 AND time_to_maturity > 0 AND implied_vol > 0"
)
_PAYOFF_SIGN = "if(option_type = 'call', 1, -1)"


def _normal_cdf_sql(x: str) -> str:
    abs_x = f"least(abs({x}), 40)"
    numerator, denominator = (
        " + ".join(
            f"{coefficient}::DOUBLE * {abs_x} ^ {power}"
            for power, coefficient in enumerate(reversed(coefficients))
        )
        for coefficients in (TAIL_NUMERATOR, TAIL_DENOMINATOR)
    )
    return (
        f"abs(({x} > 0)::INT - exp({abs_x} ^ 2 / -2) * ({numerator}) / ({denominator}))"
    )


def with_european_value(
    options_sql: str,
    volatility_expr: str = "implied_vol",
    output_column: str = "model_price",
) -> str:
    """Build a query that adds the Black-Scholes price to each option row."""
    return f"""
    SELECT * EXCLUDE (deviation, d1, wd1, wd2), {_PAYOFF_SIGN} * (spot * {_normal_cdf_sql("wd1")}
        - strike * exp(-risk_free_rate * time_to_maturity) * {_normal_cdf_sql("wd2")}) AS {output_column}
    FROM (
        SELECT *, if({_HAS_VALID_INPUTS}, {volatility_expr} * sqrt(time_to_maturity), NULL) AS deviation,
            if({_HAS_VALID_INPUTS}, ln(spot / strike) + risk_free_rate * time_to_maturity + deviation ^ 2 / 2,
                NULL) / deviation AS d1,
            {_PAYOFF_SIGN} * d1 AS wd1, {_PAYOFF_SIGN} * (d1 - deviation) AS wd2
        FROM ({options_sql})
    )
    """


def _lattice_values_sql(options_sql: str, key: str) -> str:
    """Build a query for American and European prices on a 50-step lattice, omitting options that cannot be priced."""
    return f"""
    WITH RECURSIVE terms AS (
        SELECT {key}, {_PAYOFF_SIGN} AS w, spot, strike, exp(implied_vol * sqrt(time_to_maturity / 50)) AS u,
            exp(risk_free_rate * time_to_maturity / 50) AS g, (g - 1 / u) / (u - 1 / u) AS p
        FROM ({options_sql}) WHERE {_HAS_VALID_INPUTS}
    ),
    lattice AS (
        SELECT *, 50 AS step, [greatest(w * (spot * u ^ (2 * j - 50) - strike), 0) FOR j IN range(51)] AS american,
            [greatest(w * (spot * u ^ (2 * j - 50) - strike), 0) FOR j IN range(51)] AS european
        FROM terms WHERE p BETWEEN 0 AND 1 AND u <= 1e4
        UNION ALL
        SELECT * EXCLUDE (step, american, european), step - 1,
            [greatest(w * (spot * u ^ (2 * j - step + 1) - strike),
                (p * american[j + 2] + (1 - p) * american[j + 1]) / g)
                FOR j IN range(step)],
            [(p * european[j + 2] + (1 - p) * european[j + 1]) / g FOR j IN range(step)]
        FROM lattice WHERE step > 0
    )
    SELECT {key}, american[1] AS american, european[1] AS european FROM lattice WHERE step = 0
    """


def _test_errors_sql(samples_sql: str) -> str:
    """Build a query for the Black-Scholes errors on the imputed test rows."""
    impute_exprs = ", ".join(
        f"coalesce({c}, avg({c}) OVER (PARTITION BY ticker)) AS {c}"
        for c in (*BASE_FEATURES, LABEL)
    )
    imputed_sql = f"SELECT ticker, option_type, {impute_exprs} FROM ({samples_sql}) WHERE split_name = 'test'"
    return f"""
    SELECT ticker, option_type, count(*) AS n_test, count(model_price - last_price) AS n_priced,
        sqrt(avg((model_price - last_price) ^ 2)) AS rmse, sqrt(avg((scaled - last_price) ^ 2)) AS rmse_scaled
    FROM ({with_european_value(with_european_value(imputed_sql), "implied_vol / 100", "scaled")}) GROUP BY ALL
    """


_VALUED_QUOTES = f"SELECT *, model_price - last_price AS price_error FROM ({with_european_value(ENRICHED_QUOTES)})"

EUROPEAN_VALUES = f"""
SELECT row_id, ticker, option_type, trade_date, last_price, model_price, price_error FROM ({_VALUED_QUOTES})
"""

AMERICAN_VALUES = f"""
SELECT sample_id, ticker, option_type, american AS american_price
FROM pricing_samples LEFT JOIN ({_lattice_values_sql("FROM pricing_samples", "sample_id")}) USING (sample_id)
"""

EXERCISE_PREMIUMS = f"""
SELECT ticker, option_type, count(*) AS n_priced, avg(american - european) AS mean_premium,
    max(american - european) AS max_premium, sqrt(avg((american - last_price) ^ 2)) AS rmse_american,
    sqrt(avg(price_error ^ 2)) AS rmse_black_scholes
FROM ({_VALUED_QUOTES}) JOIN ({_lattice_values_sql(ENRICHED_QUOTES, "row_id")}) USING (row_id)
WHERE last_price IS NOT NULL GROUP BY ALL
"""

SAMPLE_TEST_ERRORS = _test_errors_sql(SAMPLES_WITH_TRAIN_SPLIT)

QUOTE_TEST_ERRORS = _test_errors_sql(ENRICHED_QUOTES)

BUCKET_ERRORS = f"""
SELECT ticker, option_type,
    len([edge FOR edge IN [-0.2, -0.05, 0.05, 0.2] IF edge <= ln(strike / spot)])::INT AS moneyness_band,
    len([edge FOR edge IN [7, 30, 90, 365] IF edge < expiration - trade_date])::INT AS maturity_band,
    count(*) AS n_quotes, avg(price_error) AS bias, avg(abs(price_error)) AS mae, sqrt(avg(price_error ^ 2)) AS rmse,
    median(implied_vol) AS median_vol
FROM ({_VALUED_QUOTES}) WHERE price_error IS NOT NULL GROUP BY ALL
"""

# Snapshot rows with a valid bid and ask, enriched with spot, rate and maturity as of the snapshot date.
TWO_SIDED_QUOTES = """
SELECT *, (expiration - snapshot_date) / 365.25::DOUBLE AS time_to_maturity,
    (SELECT max(close_value) FROM market_closes WHERE symbol = ticker AND close_date = snapshot_date) AS spot,
    (SELECT max(close_value) / 100
        FROM market_closes WHERE symbol = '^IRX' AND close_date = snapshot_date) AS risk_free_rate
FROM option_snapshots WHERE bid > 0 AND ask >= bid
"""

PARITY_GAPS = f"""
WITH firsts AS (
    SELECT *, (bid + ask) / 2 AS mid FROM ({TWO_SIDED_QUOTES}) WHERE strike > 0 AND time_to_maturity > 0
    QUALIFY row_number() OVER (PARTITION BY ticker, snapshot_date, expiration, strike, option_type ORDER BY row_id) = 1
),
pairs AS (
    SELECT ticker, snapshot_date, expiration,
        c.mid - p.mid - c.spot + strike * exp(-c.risk_free_rate * c.time_to_maturity) AS gap
    FROM firsts c JOIN firsts p USING (ticker, snapshot_date, expiration, strike)
    WHERE c.option_type = 'call' AND p.option_type = 'put'
)
SELECT ticker, snapshot_date, expiration, count(*) AS n_pairs, avg(gap) AS mean_gap, max(abs(gap)) AS max_abs_gap
FROM pairs WHERE gap IS NOT NULL GROUP BY ALL
"""

RESIDUAL_CORRELATIONS = f"""
WITH pairs AS (
    SELECT ticker, option_type, signal_name, if(cell IS NULL, NULL, (last_price - model_price) / spot) AS y,
        if(y IS NULL, NULL, cell) AS x
    FROM ({with_european_value("FROM pricing_samples")})
        UNPIVOT INCLUDE NULLS (cell FOR signal_name IN (gs, sc, vix, pcr))
),
fits AS (
    SELECT ticker, option_type, signal_name, count(y) AS n_pairs, corr(y, x) AS r, regr_slope(y, x) AS b,
        count(y) >= 3 AND least(stddev_pop(x), stddev_pop(y)) >= 1e-9 AS defined
    FROM pairs GROUP BY ALL
)
SELECT ticker, option_type, signal_name, n_pairs, if(defined, r, NULL) AS correlation, if(defined, b, NULL) AS slope
FROM fits
"""
