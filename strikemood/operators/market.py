"""Join closing prices, the volatility index and the interest rate by exact date.

Missing values are not forward-filled, and the enrichment joins preserve the row count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.study import INTEREST_RATE, VOLATILITY_INDEX

PERCENT_DIVISOR = 100


def select_closes(closes: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return closing prices from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""
    return closes.filter(
        (col("close_date") >= start_date) & (col("close_date") < end_date)
    )


def select_closes_for_quotes(closes: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return closing prices for the quoted tickers, the volatility index and the interest rate."""
    required_symbols = array("ticker", lit(VOLATILITY_INDEX), lit(INTEREST_RATE))
    symbols = (
        quotes.select("ticker")
        .distinct()
        .select(explode(required_symbols).alias("symbol"))
    )
    return closes.join(symbols, "symbol", "left_semi")


def with_spot(
    rows: DataFrame,
    closes: DataFrame,
    day: str = "trade_date",
    output_column: str = "spot",
) -> DataFrame:
    """Add the closing price of the row's ticker on the date in column ``day``."""
    spot_prices = (
        closes.select("symbol", "close_date", "close_value")
        .distinct()
        .toDF("ticker", day, output_column)
    )
    return broadcast_or_salt_join(rows, spot_prices, ["ticker", day], "left")


def with_indices(
    rows: DataFrame, closes: DataFrame, day: str = "trade_date"
) -> DataFrame:
    """Add ``vix`` and ``risk_free_rate`` (as a fraction) for the date in column ``day``."""

    def get_close(symbol: str) -> Column:
        return F.max(when(col("symbol") == symbol, col("close_value")))

    indices = (
        closes.filter(col("symbol").isin(VOLATILITY_INDEX, INTEREST_RATE))
        .groupBy(col("close_date").alias(day))
        .agg(
            get_close(VOLATILITY_INDEX).alias("vix"),
            (get_close(INTEREST_RATE) / PERCENT_DIVISOR).alias("risk_free_rate"),
        )
    )
    return broadcast_or_salt_join(rows, indices, day, "left")


def with_market_data(
    rows: DataFrame, closes: DataFrame, day: str = "trade_date"
) -> DataFrame:
    """Add ``spot``, ``vix`` and ``risk_free_rate``."""
    return with_indices(with_spot(rows, closes, day), closes, day)
