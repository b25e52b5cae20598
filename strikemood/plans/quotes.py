"""Jobs that validate, deduplicate and summarise the loaded option snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    explode,
    monotonically_increasing_id,
    size,
)

from strikemood.operators import profiles, quality, quotes, ratios
from strikemood.operators.ordering import get_first_per_key
from strikemood.operators.sizing import repartition_small_input
from strikemood.plans.inputs import (
    Tickers,
    load_snapshots,
    load_study_quotes,
    load_underlyings,
)
from strikemood.sources.outputs import Workspace
from strikemood.sources.tables import read_table
from strikemood.study import GROUP_KEY, TRADE_KEY, StudyWindow

VOLUME_COLUMNS = ("option_type", "volume")


def validate_quotes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Split snapshot rows into ``clean_quotes`` and ``quarantined_quotes``, and return one row per rule violation."""
    workspace = Workspace(spark, output_dir)
    validated = quality.with_rule_violations(
        repartition_small_input(
            read_table(spark, data_dir, "option_snapshots"), "row_id"
        )
    )
    is_valid = size("broken_rules") == 0
    workspace.table("clean_quotes").write(
        validated.filter(is_valid).drop("broken_rules").distinct()
    )
    quarantined = workspace.save(
        "quarantined_quotes", validated.filter(~is_valid).distinct()
    )
    return quarantined.select(
        "row_id", explode("broken_rules").alias("rule_name"), "ticker", "source_file"
    )


def audit_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each ticker's file and row counts with its call and put counts after deduplication."""
    return quality.build_row_count_report(
        read_table(spark, data_dir, "option_snapshots")
    )


def dedupe_quotes(
    spark: SparkSession, data_dir: str, *, keys: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate trades, keeping the row from the earliest snapshot. ``keys`` overrides the deduplication key."""
    if keys is None:
        return quotes.deduplicate_trades(load_snapshots(spark, data_dir))
    return get_first_per_key(
        load_snapshots(spark, data_dir, [*quotes.QUOTE_COLUMNS, *keys]),
        keys,
        quotes.DEDUP_ORDER,
    )


def find_duplicate_quotes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all occurrences of duplicate trades to ``duplicate_quotes``, with their implied volatility drift.

    The output files are sorted by trade timestamp and contract symbol.
    """
    columns = (
        "row_id",
        *TRADE_KEY,
        "ticker",
        "source_file",
        "snapshot_date",
        "last_price",
        "implied_vol",
    )
    # Assign a unique ID at scan time so the sort can distribute even exact duplicates across tasks.
    snapshots = load_snapshots(spark, data_dir, columns).withColumn(
        "scan_no", monotonically_increasing_id()
    )
    sort_keys = (
        asc_nulls_last("last_trade_ts"),
        asc_nulls_last("contract_symbol"),
        "row_id",
        "scan_no",
    )
    report = quotes.find_duplicate_trades(snapshots).orderBy(*sort_keys).drop("scan_no")
    return Workspace(spark, output_dir).save("duplicate_quotes", report)


def split_calls_puts(
    spark: SparkSession,
    data_dir: str,
    *,
    type_column: str = "source_file",
    output_dir: str | None = None
) -> DataFrame:
    """Write ``quotes_by_side``, partitioned into calls and puts based on the free text in ``type_column``."""
    quotes_by_side = quotes.explode_by_option_type(
        read_table(spark, data_dir, "option_snapshots"), type_column
    )
    output = quotes_by_side.select(
        "side_name", "row_id", "type_text", "ticker", "contract_symbol", "last_price"
    )
    return Workspace(spark, output_dir).save(
        "quotes_by_side", output, partition_by=["side_name"], rebalance=False
    )


def normalize_quote_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the UTC trade date, snapshot date and expiry for each snapshot row."""
    return quotes.with_trade_date(
        load_snapshots(spark, data_dir, ["row_id", "ticker", "expiration"])
    )


def filter_study_window(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Select the snapshot rows last traded inside the study window, before any deduplication."""
    return quotes.filter_by_trade_window(load_snapshots(spark, data_dir), window)


def time_to_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the time from trade to expiry in years to each snapshot row, dropping trades on the expiry date."""
    return quotes.with_maturity(normalize_quote_dates(spark, data_dir))


def prepare_study_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    tickers: Tickers = None,
    window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Return one row per trade for the listed tickers within the study window, with its time to maturity."""
    return load_study_quotes(spark, data_dir, window, tickers=tickers)


def daily_volume_by_side(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Count the study's trades and sum their call and put volumes per trade date."""
    return (
        load_study_quotes(spark, data_dir, window, VOLUME_COLUMNS)
        .groupBy("trade_date")
        .agg(*ratios.side_volume_aggregates())
    )


def put_call_ratio(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Compute the daily put-call volume ratio across all listed tickers, counting each trade once."""
    return ratios.compute_daily_ratio(
        load_study_quotes(spark, data_dir, window, VOLUME_COLUMNS)
    ).drop("n_quotes")


def put_call_ratio_by_level(
    spark: SparkSession, data_dir: str, *, window: StudyWindow = StudyWindow()
) -> DataFrame:
    """Compute the daily put-call ratio at the ticker, sector and market levels."""
    study_quotes = load_study_quotes(spark, data_dir, window, VOLUME_COLUMNS)
    return ratios.compute_ratio_by_level(
        study_quotes, load_underlyings(spark, data_dir)
    )


def quote_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the age of trades at their first snapshot and the underlying's price change over that period.

    A quote's volatility is as of the snapshot date while its price is as of the trade date, so a large
    move in the underlying means the two reflect different market conditions.
    """
    deduplicated_trades = quotes.deduplicate_trades(
        load_snapshots(spark, data_dir, ["ticker"])
    )
    return quality.build_staleness_report(
        deduplicated_trades, read_table(spark, data_dir, "market_closes")
    )


def approx_quote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of price, volatility, volume and open interest per ticker and option type."""
    columns = ("last_price", "implied_vol", "volume", "open_interest")
    quantiles = {**profiles.QUARTILES, "p99": 0.99}
    snapshots = repartition_small_input(
        read_table(spark, data_dir, "option_snapshots").select(*GROUP_KEY, *columns)
    )
    return profiles.sketch_quantiles(snapshots, GROUP_KEY, columns, quantiles)


def approx_distinct_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct contract and trade counts per ticker, per sector and overall, without deduplicating."""
    return profiles.sketch_distinct_trades(
        read_table(spark, data_dir, "option_snapshots")
    )
