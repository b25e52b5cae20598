"""Put and call volume aggregates and the put/call ratio (PCR)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping, lit, try_divide, when

from strikemood.operators.sizing import broadcast_or_salt_join, broadcast_if_small

MARKET_MEMBER = "ALL"


def side_volume_aggregates() -> list[Column]:
    """Return aggregate expressions for ``n_quotes``, ``call_volume`` and ``put_volume``.

    An option type's total is null if it has no quotes, and zero if all its volumes are null.
    """
    volume = coalesce("volume", lit(0))
    sums = [
        F.sum(when(col("option_type") == side, volume)).alias(f"{side}_volume")
        for side in ("call", "put")
    ]
    return [count("*").alias("n_quotes"), *sums]


def put_call_volume_ratio() -> Column:
    """Return put volume divided by call volume, or null if either is null or call volume is zero."""
    return try_divide("put_volume", "call_volume")


def level_columns() -> list[Column]:
    """Return ``level_name`` and ``member_name`` for the ticker, sector and grand total grouping sets."""
    level = (
        when(grouping("ticker") == 0, "ticker")
        .when(grouping("sector") == 0, "sector")
        .otherwise("market")
    )
    return [
        level.alias("level_name"),
        coalesce("ticker", "sector", lit(MARKET_MEMBER)).alias("member_name"),
    ]


def compute_daily_ratio(quotes: DataFrame) -> DataFrame:
    """Compute volumes and ``pcr`` per trade date across all tickers."""
    return (
        quotes.groupBy("trade_date")
        .agg(*side_volume_aggregates())
        .withColumn("pcr", put_call_volume_ratio())
    )


def compute_ratio_by_level(quotes: DataFrame, underlyings: DataFrame) -> DataFrame:
    """Compute volumes and ``pcr`` per trade date for each ticker, each sector and the whole market."""
    measures = ("n_quotes", "call_volume", "put_volume")
    grouping_sets = [["trade_date", "ticker"], ["trade_date", "sector"], ["trade_date"]]
    return (
        quotes.groupBy("trade_date", "ticker")
        .agg(*side_volume_aggregates())
        .join(broadcast_if_small(underlyings.select("ticker", "sector")), "ticker")
        .groupingSets(grouping_sets, "trade_date", "ticker", "sector")
        .agg(*level_columns(), *(F.sum(name).alias(name) for name in measures))
        .select(
            "trade_date",
            "level_name",
            "member_name",
            *measures,
            put_call_volume_ratio().alias("pcr"),
        )
    )


def with_daily_ratio(quotes: DataFrame, tallies: DataFrame | None = None) -> DataFrame:
    """Add the market-wide ``pcr`` for each quote's trade date.

    Pass ``tallies``, ``volume`` pre-aggregated by ``trade_date`` and ``option_type``, to avoid rescanning the quotes.
    """
    daily_ratio = compute_daily_ratio(quotes if tallies is None else tallies)
    return broadcast_or_salt_join(
        quotes, daily_ratio.select("trade_date", "pcr"), "trade_date", "left"
    )
