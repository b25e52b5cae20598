"""Solve for implied volatility from traded prices, per trade and per ticker and trade date."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from strikemood.functions.black_scholes import (
    MAX_VOLATILITY,
    MIN_VOLATILITY,
    PRICE_MARGIN,
    has_pricing_inputs,
    implied_volatility,
    vega,
    with_european_value,
)
from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.session import materialize

TRADING_DAY_KEY = ["ticker", "trade_date"]
GRID_POINTS = 24
# Newton's method converges quadratically, so the error left after a step this small is far below the tolerance.
STEP_TOLERANCE = 1e-7
BRACKET_TOLERANCE = 1e-12
# Maximum iterations that may use Newton steps; later ones use bisection, which is guaranteed to terminate.
NEWTON_PASSES = 12


def with_solved_volatility(quotes: DataFrame) -> DataFrame:
    """Add each trade's implied volatility as ``solved_vol``, and an ``outcome`` giving the reason when it is null."""
    price = col("last_price")
    min_price = col("_floor")
    max_price = col("_ceiling")
    outcome = (
        when(price.isNull() | min_price.isNull(), "bad_input")
        .when(price <= min_price + PRICE_MARGIN, "too_low")
        .when(price >= max_price - PRICE_MARGIN, "too_high")
        .otherwise("solved")
    )
    return (
        quotes.transform(with_european_value, lit(MIN_VOLATILITY), "_floor")
        .transform(with_european_value, lit(MAX_VOLATILITY), "_ceiling")
        .withColumn("outcome", outcome)
        .withColumn(
            "solved_vol", implied_volatility(when(col("outcome") == "solved", price))
        )
        .drop("_floor", "_ceiling")
    )


def _mean_price_error() -> Column:
    """Return the mean of model price minus traded price, which increases with volatility."""
    return avg(col("model_price") - col("last_price"))


def _find_initial_brackets(options: DataFrame) -> DataFrame:
    """Find adjacent volatility grid points that bracket the root, and an initial guess, per ticker and trade date."""
    grid = np.geomspace(MIN_VOLATILITY, MAX_VOLATILITY, GRID_POINTS).tolist()
    grid_errors = (
        with_european_value(options.withColumn("vol", explode(lit(grid))), col("vol"))
        .groupBy(*TRADING_DAY_KEY, "vol")
        .agg(count("*").alias("n_quotes"), _mean_price_error().alias("excess"))
    )
    error = col("excess")
    grid_point = struct("vol", "excess")
    brackets = grid_errors.groupBy(*TRADING_DAY_KEY, "n_quotes").agg(
        (
            (min_by(error, "vol") < -PRICE_MARGIN)
            & (max_by(error, "vol") > PRICE_MARGIN)
        ).alias("open"),
        F.max(when(error < 0, grid_point)).alias("below"),
        F.min(when(error >= 0, grid_point)).alias("above"),
    )
    low, high = col("below.vol"), col("above.vol")
    guess = low + (high - low) * col("below.excess") / (
        col("below.excess") - col("above.excess")
    )
    return brackets.select(
        *TRADING_DAY_KEY,
        "n_quotes",
        "open",
        low.alias("low"),
        high.alias("high"),
        when(brackets["open"], guess).alias("vol")
    )


def _run_solver_step(
    options: DataFrame, fits: DataFrame, use_newton: bool
) -> DataFrame:
    """Run one iteration per fit: a Newton step if enabled and within the bracket, otherwise bisection."""
    vol, error = col("vol"), col("excess")
    evaluated = (
        with_european_value(broadcast_or_salt_join(options, fits, TRADING_DAY_KEY), vol)
        .groupBy(*fits.columns)
        .agg(_mean_price_error().alias("excess"), avg(vega(vol)).alias("slope"))
    )
    updated_brackets = evaluated.withColumns(
        {
            "low": when(error < 0, vol).otherwise(col("low")),
            "high": when(error < 0, col("high")).otherwise(vol),
            "step": try_divide(-error, "slope"),
        }
    )
    low = col("low")
    high = col("high")
    step = col("step")
    accept_newton = coalesce(
        lit(use_newton) & (vol + step).between(low, high), lit(False)
    )
    return updated_brackets.withColumns(
        {
            "vol": when(accept_newton, vol + step).otherwise((low + high) / 2),
            "open": when(accept_newton, F.abs(step) > STEP_TOLERANCE).otherwise(
                high - low > BRACKET_TOLERANCE
            ),
        }
    ).select(*fits.columns)


def fit_daily_volatility(samples: DataFrame) -> DataFrame:
    """Fit one volatility per ticker and trade date so that the mean model price equals the mean traded price.

    All groups are solved together. Each iteration joins and aggregates the rows of the unconverged
    groups, so even a very large group is distributed across the cluster.
    """
    pricing_cols = (
        "option_type",
        "spot",
        "strike",
        "time_to_maturity",
        "risk_free_rate",
        "last_price",
    )
    options = samples.filter(has_pricing_inputs() & isnotnull("last_price")).select(
        *TRADING_DAY_KEY, *pricing_cols
    )
    fits = materialize(_find_initial_brackets(options))
    n_iterations = 0
    while not fits.filter("open").isEmpty():
        updated_fits = _run_solver_step(
            options, fits.filter("open"), use_newton=n_iterations < NEWTON_PASSES
        )
        fits = materialize(fits.filter("not open").unionByName(updated_fits))
        n_iterations = n_iterations + 1
    return fits.select(*TRADING_DAY_KEY, "n_quotes", col("vol").alias("fitted_vol"))
