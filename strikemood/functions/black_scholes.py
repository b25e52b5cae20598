"""European option pricing without dividends (Black and Scholes, 1973).

These functions read the columns ``option_type``, ``spot``, ``strike``, ``time_to_maturity`` and
``risk_free_rate``. Any option type other than ``call`` is treated as a put.
"""

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    log,
    pandas_udf,
    sqrt,
    struct,
    try_divide,
    when,
)

# Coefficients of Hart's rational approximation of the normal tail (West, 2005), highest power first. Its
# absolute error is within double precision. Needed because neither Spark nor NumPy provides erf.
TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)
# The tail probability underflows to zero before this many standard deviations.
TAIL_CUTOFF = 40.0

# Implied volatility search bounds. Prices must lie between the model prices at these bounds, by PRICE_MARGIN.
MIN_VOLATILITY = 0.01
MAX_VOLATILITY = 5.0
PRICE_MARGIN = 0.0001
BISECTION_ITERATIONS = 44


def _polynomial_sql(coefficients: tuple[float, ...], variable: str) -> str:
    return reduce(
        lambda acc, term: f"({acc} * {variable} + {term})",
        (f"{value}D" for value in coefficients),
    )


def payoff_sign() -> Column:
    """Return +1 for a call and -1 for a put."""
    return when(col("option_type") == "call", 1.0).otherwise(-1.0)


def has_pricing_inputs() -> Column:
    """Check that a row has valid pricing inputs, excluding volatility."""
    all_positive = (
        (col("spot") > 0) & (col("strike") > 0) & (col("time_to_maturity") > 0)
    )
    return all_positive & col("risk_free_rate").isNotNull()


def discounted_strike() -> Column:
    """Return the present value of the strike under continuous compounding."""
    return col("strike") * exp(-col("risk_free_rate") * col("time_to_maturity"))


def _d1(total_vol: Column) -> Column:
    log_moneyness = log(col("spot") / col("strike")) + col("risk_free_rate") * col(
        "time_to_maturity"
    )
    return try_divide(log_moneyness, total_vol) + total_vol / 2


def _with_normal_cdfs(rows: DataFrame, *columns: str) -> DataFrame:
    """Replace each given column with the standard normal CDF of its value."""

    def cdf(column: str) -> Column:
        abs_column = f"{column}_distance"
        ratio = f"{_polynomial_sql(TAIL_NUMERATOR, abs_column)} / {_polynomial_sql(TAIL_DENOMINATOR, abs_column)}"
        return expr(
            f"abs(int({column} > 0) - exp({abs_column} * {abs_column} / -2) * {ratio})"
        )

    abs_columns = {
        f"{column}_distance": expr(f"least(abs({column}), {TAIL_CUTOFF}D)")
        for column in columns
    }
    return (
        rows.withColumns(abs_columns)
        .withColumns({column: cdf(column) for column in columns})
        .drop(*abs_columns)
    )


def with_european_value(
    options: DataFrame, volatility: Column, name: str = "model_price"
) -> DataFrame:
    """Add the Black-Scholes price of each option as column ``name``.

    The price is null if an input is null, or if spot, strike, maturity or volatility is not positive.
    The formula is built in steps so that generated code evaluates each expensive term once per row.
    """
    sign = payoff_sign()
    total_vol = volatility * sqrt("time_to_maturity")
    price = sign * col("spot") * col("_spot_share") - sign * discounted_strike() * col(
        "_strike_share"
    )
    return (
        options.withColumn(
            "_d1", when(has_pricing_inputs() & (volatility > 0), _d1(total_vol))
        )
        .withColumns(
            {
                "_spot_share": sign * col("_d1"),
                "_strike_share": sign * (col("_d1") - total_vol),
            }
        )
        .transform(_with_normal_cdfs, "_spot_share", "_strike_share")
        .withColumn(name, price)
        .drop("_d1", "_spot_share", "_strike_share")
    )


def vega(volatility: Column) -> Column:
    """Return the derivative of price with respect to volatility, for rows with valid pricing inputs."""
    sqrt_t = sqrt("time_to_maturity")
    density = exp(F.pow(_d1(volatility * sqrt_t), 2) / -2) / math.sqrt(2 * math.pi)
    return col("spot") * sqrt_t * density


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    abs_x = np.minimum(np.abs(x), TAIL_CUTOFF)
    ratio = np.polyval(TAIL_NUMERATOR, abs_x) / np.polyval(TAIL_DENOMINATOR, abs_x)
    tail = np.exp(abs_x * abs_x / -2) * ratio
    return np.where(x > 0, 1 - tail, tail)


def implied_volatility(price: Column) -> Column:
    """Return the Black-Scholes implied volatility for ``price``, or null if ``price`` is null.

    The price must lie between the model prices at the two volatility bounds. Bisection is
    vectorized over each Arrow batch.
    """

    @pandas_udf("double")
    def bisect(options: pd.DataFrame) -> pd.Series:
        valid_options = options.dropna()
        target_price, sign, spot, strike_pv, sqrt_t = valid_options.to_numpy(float).T
        log_moneyness = np.log(spot / strike_pv)
        low = np.full(len(valid_options), MIN_VOLATILITY)
        width = MAX_VOLATILITY - MIN_VOLATILITY
        for _ in range(BISECTION_ITERATIONS):
            width /= 2
            total_vol = (low + width) * sqrt_t
            d1 = log_moneyness / total_vol + total_vol / 2
            model_price = sign * (
                spot * _normal_cdf(sign * d1)
                - strike_pv * _normal_cdf(sign * (d1 - total_vol))
            )
            low += width * (model_price < target_price)
        return pd.Series(low + width / 2, valid_options.index).reindex(options.index)

    return bisect(
        struct(
            price, payoff_sign(), "spot", discounted_strike(), sqrt("time_to_maturity")
        )
    )
