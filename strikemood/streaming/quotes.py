"""Streaming jobs for option snapshots.

Each run processes the files that have landed since the last run with the same ``output_dir`` and
returns the table's current contents. Setting ``pace.poll_seconds`` keeps the query running instead; tickers
and closing prices are then limited to those available at startup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, max_by, struct, zeroifnull

from strikemood.operators.quotes import (
    DEDUP_ORDER,
    filter_study_snapshots,
    with_trade_date,
)
from strikemood.operators.valuation import find_mispriced_quotes
from strikemood.sources import snapshot_csv
from strikemood.sources.file_trees import stream_file_tree
from strikemood.sources.outputs import Workspace
from strikemood.sources.tables import read_table, stream_table, cast_counts_to_integers
from strikemood.streaming import merges
from strikemood.streaming.runner import TriggerConfig, run_stream, deduplicate_stream
from strikemood.study import GROUP_KEY, TRADE_KEY, StudyWindow


def stream_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    input_root: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest each snapshot file once into ``ingested_quotes`` and summarise by ticker, snapshot date and option type.

    Malformed lines are quarantined in ``ingested_bad_lines``; unusable files are logged in ``ingested_skipped_files``.
    """
    workspace = Workspace(spark, output_dir)
    quotes = workspace.table("ingested_quotes")
    quarantine = workspace.table("ingested_bad_lines")
    skipped_files = workspace.table("ingested_skipped_files")
    if input_root:
        files = stream_file_tree(spark, input_root, pace.files_per_batch)
    else:
        files = stream_table(spark, data_dir, "snapshot_files", pace.files_per_batch)

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        merges.append_once(quotes, snapshot_csv.good_quotes(batch_df), batch_no)
        merges.append_once(quarantine, snapshot_csv.bad_lines(batch_df), batch_no)
        merges.append_once(
            skipped_files, snapshot_csv.skipped_files(batch_df), batch_no
        )

    run_stream(snapshot_csv.parse_lines(files), quotes, pace, write_batch)
    return (
        quotes.read()
        .groupBy("ticker", "snapshot_date", "option_type")
        .agg(
            count_distinct("file_path").alias("n_files"),
            count("*").alias("n_rows"),
            count_distinct("contract_symbol").alias("n_contracts"),
            F.sum(zeroifnull("volume")).alias("total_volume"),
            F.max("last_trade_ts").alias("latest_trade_ts"),
        )
    )


def stream_dedupe_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    memory_seconds: float = 7 * 24 * 3600,
    output_dir: str | None = None,
) -> DataFrame:
    """Append each trade to ``new_trades`` on first arrival, dropping all duplicates however late they arrive.

    Streaming state retains trades for only about ``memory_seconds``, which catches most duplicates.
    The remaining rows are checked against the stored table, reading only their trade date partitions.
    """
    trades = Workspace(spark, output_dir).table("new_trades", ["trade_date"])
    snapshots = stream_table(spark, data_dir, "option_snapshots", pace.files_per_batch)
    quotes = snapshots.select(
        *TRADE_KEY, "row_id", *GROUP_KEY, "snapshot_date", "last_price", "implied_vol"
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        merges.insert_if_absent(trades, with_trade_date(batch_df), TRADE_KEY, batch_no)

    run_stream(
        deduplicate_stream(quotes, TRADE_KEY, memory_seconds), trades, pace, write_batch
    )
    return trades.read().drop("trade_date")


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each contract's latest snapshot into ``current_chain``; late-arriving older files never overwrite it.

    Each micro-batch appends only the contracts it changed, so a contract's current row is the one with the
    highest ``batch_no``. Periodic compaction removes superseded rows.
    """
    chain = Workspace(spark, output_dir).table("current_chain")
    id_columns = ("row_id", *GROUP_KEY, "snapshot_date")
    quote_columns = (
        "last_trade_ts",
        "last_price",
        "bid",
        "ask",
        "implied_vol",
        "open_interest",
    )
    latest_quotes = (
        cast_counts_to_integers(
            stream_table(spark, data_dir, "option_snapshots", pace.files_per_batch)
        )
        .dropna(subset="contract_symbol")
        .groupBy("contract_symbol")
        .agg(
            max_by(struct(*id_columns, *quote_columns), struct(*DEDUP_ORDER)).alias(
                "newest"
            ),
            F.min("snapshot_date").alias("first_snapshot_date"),
        )
        .select("*", "newest.*")
        .select("contract_symbol", *id_columns, "first_snapshot_date", *quote_columns)
    )
    run_stream(
        latest_quotes,
        chain,
        pace,
        lambda batch_df, batch_no: merges.upsert(
            chain, batch_df, ["contract_symbol"], batch_no
        ),
    )
    return merges.read_latest_records(chain, ["contract_symbol"])


def stream_put_call_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    window: StudyWindow = StudyWindow(),
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the market-wide put-call ratio in ``daily_ratio`` without double-counting trades.

    A late-arriving earlier snapshot replaces the volume already counted, so deduplicated trades are stored in
    ``counted_trades`` and the affected dates are re-aggregated.
    """
    workspace = Workspace(spark, output_dir)
    trades = workspace.table("counted_trades", ["trade_date"])
    ratios = workspace.table("daily_ratio")
    snapshots = cast_counts_to_integers(
        stream_table(spark, data_dir, "option_snapshots", pace.files_per_batch)
    )
    quotes = snapshots.select(
        *TRADE_KEY, *DEDUP_ORDER, *GROUP_KEY, "expiration", "volume"
    )

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        merges.upsert_earliest_quotes(
            trades, batch_df, merges.Batch(batch_no, batch_no)
        )
        merges.refresh_daily_ratio(ratios, trades, batch_no)

    run_stream(
        filter_study_snapshots(
            quotes, read_table(spark, data_dir, "underlyings"), window
        ),
        ratios,
        pace,
        write_batch,
    )
    return ratios.read()


def stream_mispricing_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = TriggerConfig(),
    output_dir: str | None = None,
) -> DataFrame:
    """Append quotes whose model price is well outside the bid-ask spread to ``alerts``, once per snapshot row."""
    alerts = Workspace(spark, output_dir).table("alerts")
    snapshots = stream_table(spark, data_dir, "option_snapshots", pace.files_per_batch)
    mispriced_quotes = find_mispriced_quotes(
        snapshots, read_table(spark, data_dir, "market_closes")
    )
    run_stream(deduplicate_stream(mispriced_quotes, ["row_id"]), alerts, pace)
    return alerts.read()
