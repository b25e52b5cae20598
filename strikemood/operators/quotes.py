"""Filter and deduplicate overlapping daily snapshots into the study's quotes."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, explode, isnull, lower, when

from strikemood.functions.dates import utc_date, utc_midnight, years_between
from strikemood.operators.ordering import get_first_per_key
from strikemood.operators.sizing import broadcast_or_salt_join, join_key_summary
from strikemood.study import TRADE_KEY, StudyWindow

DEDUP_ORDER = ("snapshot_date", "row_id")
# Snapshot columns retained in a deduplicated quote.
QUOTE_COLUMNS = (
    "row_id",
    "ticker",
    "option_type",
    *TRADE_KEY,
    "snapshot_date",
    "expiration",
    "strike",
    "last_price",
    "implied_vol",
    "volume",
)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_listed_tickers(df: DataFrame, underlyings: DataFrame) -> DataFrame:
    """Keep rows whose ticker is in ``underlyings``."""
    return broadcast_or_salt_join(
        df, underlyings.select("ticker"), "ticker", "left_semi"
    ).select(*df.columns)


def deduplicate_trades(
    snapshots: DataFrame,
    order: Sequence[Column | str] = DEDUP_ORDER,
    **extra_aggs: Column
) -> DataFrame:
    """Return one row per trade, taken from the earliest snapshot that contains it."""
    # Spark's sort prefix is the first eight bytes of the leading key, which distinguishes timestamps but not symbols.
    return get_first_per_key(
        snapshots, ["last_trade_ts", "contract_symbol"], order, **extra_aggs
    )


def order_by_values() -> list[Column | str]:
    """Return sort keys for records without a row ID: earliest snapshot, then ascending values, nulls last."""
    tiebreak_cols = (
        "ticker",
        "option_type",
        "expiration",
        "strike",
        "last_price",
        "implied_vol",
        "volume",
    )
    return [
        "snapshot_date",
        *(key for name in tiebreak_cols for key in (isnull(name), name)),
    ]


def find_duplicate_trades(snapshots: DataFrame) -> DataFrame:
    """Return all rows of duplicated trades, with ``n_copies`` and the ``vol_drift`` from the first occurrence."""
    first_records = deduplicate_trades(
        snapshots.select(*TRADE_KEY, *DEDUP_ORDER, "implied_vol"), n_copies=count("*")
    )
    duplicate_summary = first_records.filter(col("n_copies") > 1).select(
        *TRADE_KEY, "n_copies", col("implied_vol").alias("first_vol")
    )
    return (
        join_key_summary(snapshots, duplicate_summary, TRADE_KEY, row_count="n_copies")
        .withColumn("vol_drift", col("implied_vol") - col("first_vol"))
        .drop("first_vol")
    )


def filter_by_trade_window(snapshots: DataFrame, window: StudyWindow) -> DataFrame:
    """Keep rows last traded within the window. The bounds are timestamps to allow predicate pushdown."""
    trade_ts = col("last_trade_ts")
    return snapshots.filter(
        (trade_ts >= utc_midnight(window.start))
        & (trade_ts < utc_midnight(window.end + timedelta(1)))
    )


def with_trade_date(quotes: DataFrame) -> DataFrame:
    """Add the UTC date of the last trade, which may be much earlier than the snapshot date."""
    return quotes.withColumn("trade_date", utc_date("last_trade_ts"))


def is_off_expiry() -> Column:
    """Check whether a quote's trade date differs from its expiry date, or its expiry date is null."""
    return ~col("trade_date").eqNullSafe(col("expiration")) | col("expiration").isNull()


def with_maturity(quotes: DataFrame) -> DataFrame:
    """Add ``time_to_maturity`` in years from the trade date, dropping trades on the expiry date.

    Negative and null maturities are retained.
    """
    return quotes.filter(is_off_expiry()).withColumn(
        "time_to_maturity", years_between("trade_date", "expiration")
    )


def filter_study_snapshots(
    snapshots: DataFrame, underlyings: DataFrame, window: StudyWindow
) -> DataFrame:
    """Keep rows for listed tickers within the study window.

    Duplicates of a trade share its timestamp, so this can run before deduplication to reduce the shuffle.
    """
    return filter_listed_tickers(filter_by_trade_window(snapshots, window), underlyings)


def build_study_quotes(
    snapshots: DataFrame,
    underlyings: DataFrame,
    window: StudyWindow,
    order: Sequence[Column | str] = DEDUP_ORDER,
) -> DataFrame:
    """Return one row per trade of a listed ticker within the window, with ``trade_date`` and ``time_to_maturity``."""
    return with_maturity(
        with_trade_date(
            deduplicate_trades(
                filter_study_snapshots(snapshots, underlyings, window), order
            )
        )
    )


def explode_by_option_type(df: DataFrame, type_col: str) -> DataFrame:
    """Explode each row by the option types found in a free-text column, which may match call, put, both or neither."""
    sides = array(
        *(when(col("type_text").contains(side), side) for side in ("call", "put"))
    )
    return (
        df.withColumn("type_text", lower(col(type_col).cast("string")))
        .withColumn("side_name", explode(sides))
        .filter(col("side_name").isNotNull())
    )
