"""Compare model prices with traded prices and bid-ask spreads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    least,
    lit,
    log,
    min_by,
    regr_count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)

from strikemood.functions.black_scholes import discounted_strike, with_european_value
from strikemood.functions.dates import years_between
from strikemood.functions.errors import root_mean_square
from strikemood.functions.lattice import lattice_value, refined_lattice_value
from strikemood.operators.market import PERCENT_DIVISOR, with_market_data
from strikemood.operators.ordering import compute_exact_quantiles
from strikemood.operators.quality import MIN_QUOTED_VOLATILITY
from strikemood.session import materialize
from strikemood.study import GROUP_KEY, SIGNALS

# Bucket edges for log-moneyness, log(strike / spot), and for calendar days to expiry.
MONEYNESS_EDGES = (-0.2, -0.05, 0.05, 0.2)
MATURITY_EDGES = (7, 30, 90, 365)

# Minimum sample size, and minimum standard deviation of both variables, required to report a correlation.
MIN_PAIRS = 3
MIN_DEVIATION = 1e-9

# Flag a quote when the model price is above the scaled ask or below the scaled bid by more than the dollar margin.
CHEAP_FACTOR = 1.2
RICH_FACTOR = 0.8
ALERT_MARGIN = 0.05


def with_price_error(options: DataFrame) -> DataFrame:
    """Add the Black-Scholes ``model_price`` at the quoted volatility, and its ``price_error``."""
    priced = with_european_value(options, col("implied_vol"))
    return priced.withColumn("price_error", col("model_price") - col("last_price"))


def compute_black_scholes_errors(test_samples: DataFrame) -> DataFrame:
    """Compute Black-Scholes RMSE per ticker and option type, with volatility as quoted and read as a percentage."""
    priced = with_european_value(
        with_price_error(test_samples),
        col("implied_vol") / PERCENT_DIVISOR,
        "scaled_price",
    )
    return priced.groupBy(*GROUP_KEY).agg(
        count("*").alias("n_test"),
        count("price_error").alias("n_priced"),
        root_mean_square(col("price_error")).alias("rmse"),
        root_mean_square(col("scaled_price") - col("last_price")).alias("rmse_scaled"),
    )


def compute_errors_by_bucket(quotes: DataFrame) -> DataFrame:
    """Compute Black-Scholes errors and median quoted volatility by ticker, option type, moneyness and maturity."""
    log_moneyness = log(try_divide("strike", "spot"))
    days_to_expiry = datediff("expiration", "trade_date")
    bands = {
        "moneyness_band": sum(
            (log_moneyness >= edge).cast("int") for edge in MONEYNESS_EDGES
        ),
        "maturity_band": sum(
            (days_to_expiry > edge).cast("int") for edge in MATURITY_EDGES
        ),
    }
    bucket_keys = [*GROUP_KEY, *bands]
    bucketed = (
        with_price_error(quotes)
        .withColumns(bands)
        .select(*bucket_keys, "price_error", "implied_vol")
    )
    priced = materialize(bucketed).dropna(subset="price_error")
    errors = priced.groupBy(*bucket_keys).agg(
        count("*").alias("n_quotes"),
        avg("price_error").alias("bias"),
        avg(F.abs("price_error")).alias("mae"),
        root_mean_square(col("price_error")).alias("rmse"),
    )
    return errors.join(
        compute_exact_quantiles(
            priced, bucket_keys, "implied_vol", {"median_vol": 0.5}
        ),
        bucket_keys,
    )


def compute_exercise_premiums(quotes: DataFrame, n_steps: int) -> DataFrame:
    """Compute the lattice early-exercise premium, and lattice and Black-Scholes RMSE, per ticker and option type."""
    priced = with_price_error(quotes.dropna(subset="last_price")).withColumns(
        {
            "american": lattice_value(n_steps),
            "european": lattice_value(n_steps, early_exercise=False),
        }
    )
    premium = col("american") - col("european")
    summary = priced.groupBy(*GROUP_KEY).agg(
        count("american").alias("n_priced"),
        avg(premium).alias("mean_premium"),
        F.max(premium).alias("max_premium"),
        root_mean_square(col("american") - col("last_price")).alias("rmse_american"),
        root_mean_square(when(isnotnull("american"), col("price_error"))).alias(
            "rmse_black_scholes"
        ),
    )
    return summary.filter(col("n_priced") > 0)


def with_converged_value(
    options: DataFrame, step_counts: Sequence[int], tolerance: float
) -> DataFrame:
    """Add the American price from successively finer lattices, with outcome ``converged``, ``open`` or ``unpriced``."""
    is_priced = isnotnull("stop.value")
    outcome = (
        when(~is_priced, "unpriced")
        .when(col("stop.change") < tolerance, "converged")
        .otherwise("open")
    )
    return options.withColumn(
        "stop", refined_lattice_value(step_counts, tolerance)
    ).select(
        *options.columns,
        outcome.alias("outcome"),
        when(is_priced, col("stop.n_steps")).alias("n_steps"),
        col("stop.value").alias("american_price"),
        col("stop.change").alias("last_change"),
    )


def compute_residual_correlations(samples: DataFrame) -> DataFrame:
    """Correlate each signal with the spot-normalized pricing residual, per ticker and option type."""
    residuals = with_price_error(samples).withColumn(
        "residual", try_divide(-col("price_error"), "spot")
    )
    pairs = residuals.unpivot(
        [*GROUP_KEY, "residual"], list(SIGNALS), "signal_name", "signal"
    )
    regression_stats = pairs.groupBy(*GROUP_KEY, "signal_name").agg(
        regr_count("residual", "signal").alias("n_pairs"),
        regr_sxx("residual", "signal").alias("sxx"),
        regr_syy("residual", "signal").alias("syy"),
        regr_sxy("residual", "signal").alias("sxy"),
    )
    n, sxx, syy, sxy = (col(name) for name in ("n_pairs", "sxx", "syy", "sxy"))
    is_defined = (n >= MIN_PAIRS) & (least(sxx, syy) >= n * MIN_DEVIATION**2)
    return regression_stats.select(
        *GROUP_KEY,
        "signal_name",
        "n_pairs",
        when(is_defined, sxy / sqrt(sxx * syy)).alias("correlation"),
        when(is_defined, sxy / sxx).alias("slope"),
    )


def _is_two_sided() -> Column:
    return (col("bid") > 0) & (col("ask") >= col("bid"))


def _with_snapshot_date_inputs(df: DataFrame, closes: DataFrame) -> DataFrame:
    """Add spot, rate and maturity as of the snapshot date, when the bid and ask were quoted."""
    df_with_maturity = df.withColumn(
        "time_to_maturity", years_between("snapshot_date", "expiration")
    )
    return with_market_data(df_with_maturity, closes, day="snapshot_date")


def compute_parity_gaps(snapshots: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute mid-price deviations from put-call parity per ticker, snapshot date and expiry.

    A single aggregation selects the first row of each option type and pairs the call and put at each strike.
    """
    chain_keys = ("ticker", "snapshot_date", "expiration")
    valid_quotes = snapshots.filter(
        _is_two_sided()
        & (col("strike") > 0)
        & (col("expiration") > col("snapshot_date"))
    )
    mid_prices = (
        min_by(
            (col("bid") + col("ask")) / 2,
            when(col("option_type") == side, col("row_id")),
        ).alias(side)
        for side in ("call", "put")
    )
    pairs = _with_snapshot_date_inputs(
        valid_quotes.groupBy(*chain_keys, "strike").agg(*mid_prices), closes
    )
    return (
        pairs.withColumn(
            "gap", col("call") - col("put") - col("spot") + discounted_strike()
        )
        .groupBy(*chain_keys)
        .agg(
            count("gap").alias("n_pairs"),
            avg("gap").alias("mean_gap"),
            F.max(F.abs("gap")).alias("max_abs_gap"),
        )
        .filter(col("n_pairs") > 0)
    )


def find_mispriced_quotes(snapshots: DataFrame, closes: DataFrame) -> DataFrame:
    """Return quotes whose model price is well above the ask (``cheap``) or well below the bid (``rich``)."""
    valid_quotes = snapshots.filter(
        _is_two_sided() & (col("implied_vol") >= MIN_QUOTED_VOLATILITY)
    )
    priced = with_european_value(
        _with_snapshot_date_inputs(valid_quotes, closes), col("implied_vol")
    )
    is_cheap = col("model_price") > CHEAP_FACTOR * col("ask") + ALERT_MARGIN
    is_rich = col("model_price") < RICH_FACTOR * col("bid") - ALERT_MARGIN
    # Exploding null drops the row like a filter, but keeps Spark from inlining the pricing expression in a predicate.
    alert_kind = explode(
        when(is_cheap, lit(["cheap"])).when(is_rich, lit(["rich"]))
    ).alias("alert_kind")
    return priced.select(
        "row_id",
        "ticker",
        "contract_symbol",
        "snapshot_date",
        "bid",
        "ask",
        "model_price",
        alert_kind,
    )
