"""Jobs that update a stored table incrementally instead of reprocessing all history.

Spark's file stream source reads only the files that have landed since the last run with the same output directory.
Rows are assigned to batches by arrival time and ``cutoffs``, regardless of their event time. A restart resumes
from the first unfinished batch.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strikemood.operators.headlines import deduplicate_articles, filter_english
from strikemood.operators.quotes import QUOTE_COLUMNS, filter_study_snapshots
from strikemood.plans.inputs import (
    load_signal_values,
    load_study_closes,
    load_underlyings,
)
from strikemood.session import materialize
from strikemood.sources.outputs import Table, Workspace
from strikemood.sources.tables import read_table, stream_table, cast_counts_to_integers
from strikemood.streaming import merges
from strikemood.streaming.runner import TriggerConfig, run_stream
from strikemood.study import StudyWindow

BATCH_CUTOFFS = (date(2025, 11, 15), date(2025, 12, 1), date(2025, 12, 15))


def _merge_micro_batches(
    stream: DataFrame,
    arrival_column: str,
    cutoffs: Sequence[date],
    final_table: Table,
    merge_batch: Callable[[DataFrame, merges.Batch], None],
) -> None:
    """Merge new rows batch by batch. The checkpoint is stored next to ``final_table``, the table written last."""
    if list(cutoffs) != sorted(cutoffs) or len(cutoffs) >= merges.MAX_PERIODS:
        raise ValueError(
            f"batch cutoffs must be in ascending order, and fewer than {merges.MAX_PERIODS}"
        )

    def process_micro_batch(micro_batch: DataFrame, micro_batch_id: int) -> None:
        for batch_df, batch in merges.split_by_arrival(
            micro_batch, micro_batch_id, arrival_column, cutoffs
        ):
            merge_batch(batch_df, batch)

    run_stream(stream, final_table, TriggerConfig(), process_micro_batch)


def _read_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_counts_to_integers(
        stream_table(spark, data_dir, "option_snapshots").select(
            *QUOTE_COLUMNS, "loaded_at"
        )
    )


def upsert_daily_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert each batch of snapshots into ``trades``, allowing late-arriving files to correct existing quotes.

    ``merge_log`` records how many quotes each batch inserted and replaced.
    """
    workspace = Workspace(spark, output_dir)
    trades = workspace.table("trades", ["trade_date"])
    merge_log = workspace.table("merge_log")

    def merge_batch(snapshots: DataFrame, batch: merges.Batch) -> None:
        merges.upsert_earliest_quotes(trades, snapshots, batch)
        merges.log_merge_metrics(merge_log, trades, batch)

    _merge_micro_batches(
        _read_snapshot_stream(spark, data_dir),
        "loaded_at",
        cutoffs,
        merge_log,
        merge_batch,
    )
    return trades.read().drop("trade_date", "first_step", "winning_step")


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
    window: StudyWindow = StudyWindow(),
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the modelling table ``features``, rebuilding only the trade date partitions that a batch changes.

    The source quotes, including superseded versions, are stored in ``study_trades``.
    """
    workspace = Workspace(spark, output_dir)
    underlyings = load_underlyings(spark, data_dir)
    closes = load_study_closes(spark, data_dir, window)
    signals = materialize(load_signal_values(spark, data_dir))
    trades = workspace.table("study_trades", ["trade_date"])
    features = workspace.table("features", ["trade_date"])

    def merge_batch(snapshots: DataFrame, batch: merges.Batch) -> None:
        merges.merge_quote_history(
            trades, filter_study_snapshots(snapshots, underlyings, window), batch
        )
        merges.refresh_features(features, trades, closes, signals, batch)

    _merge_micro_batches(
        _read_snapshot_stream(spark, data_dir),
        "loaded_at",
        cutoffs,
        features,
        merge_batch,
    )
    return features.read()


def refresh_daily_sentiment(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = BATCH_CUTOFFS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the per-ticker ``daily_statistics``, recomputing only the days with new articles.

    Each article is scored once and stored in ``article_scores``, which is used to compute the exact median.
    """
    workspace = Workspace(spark, output_dir)
    underlyings = load_underlyings(spark, data_dir)
    lexicon = read_table(spark, data_dir, "sentiment_lexicon")
    article_scores = workspace.table("article_scores", ["seen_date"])
    daily_stats = workspace.table("daily_statistics", ["seen_date"])

    def merge_batch(batch_df: DataFrame, batch: merges.Batch) -> None:
        merges.append_scored_articles(
            article_scores, deduplicate_articles(batch_df), underlyings, lexicon, batch
        )
        merges.refresh_daily_statistics(daily_stats, article_scores, batch)

    articles = filter_english(stream_table(spark, data_dir, "news_articles"))
    _merge_micro_batches(
        articles.select("article_id", "title", "seendate", "landed_at"),
        "landed_at",
        cutoffs,
        daily_stats,
        merge_batch,
    )
    return daily_stats.read()
