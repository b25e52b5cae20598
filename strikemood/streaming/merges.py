"""Incremental merges of numbered batches into stored tables.

Each table records its last committed step, so replaying a batch is idempotent, and a job that failed between two
table writes completes the second on restart. A batch reads and rewrites only the affected partitions.
"""

from collections.abc import Collection, Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lead, lit, struct

from strikemood.functions.dates import utc_midnight
from strikemood.operators.features import with_features
from strikemood.operators.headlines import score_titles, with_seen_date
from strikemood.operators.news_search import match_tickers
from strikemood.operators.ordering import get_first_per_key
from strikemood.operators.quotes import (
    DEDUP_ORDER,
    deduplicate_trades,
    with_maturity,
    with_trade_date,
)
from strikemood.operators.ratios import (
    compute_daily_ratio,
    side_volume_aggregates,
    put_call_volume_ratio,
)
from strikemood.operators.sentiment import TICKER_DAY, daily_statistics
from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.session import materialize
from strikemood.sources.outputs import PartitionValue, Table
from strikemood.study import FEATURES, GROUP_KEY, LABEL, TRADE_KEY

# Number of batches between compactions, which rewrite a changelog table without its superseded rows.
BATCHES_PER_COMPACTION = 32
# Number of steps reserved per delivery, so a later run can use different cutoffs.
MAX_PERIODS = 10_000


class Batch(NamedTuple):
    """Batch identifiers: ``step`` is the merge sequence number; ``number`` labels the merged rows and may repeat."""

    step: int
    number: int


def split_by_arrival(
    delivery: DataFrame, delivery_no: int, arrival_column: str, cutoffs: Sequence[date]
) -> Iterator[tuple[DataFrame, Batch]]:
    """Split a delivery by arrival time into one batch ending at each UTC cutoff, plus one for the remaining rows."""
    before_cutoffs = [col(arrival_column) < utc_midnight(cutoff) for cutoff in cutoffs]
    for number, (before_start, before_end) in enumerate(
        zip([lit(False), *before_cutoffs], [*before_cutoffs, lit(True)])
    ):
        yield delivery.filter(~before_start & before_end).drop(arrival_column), Batch(
            delivery_no * MAX_PERIODS + number, number
        )


def _read_partitions(
    table: Table, partitions: Collection[PartitionValue], template_df: DataFrame
) -> DataFrame:
    """Read the given partitions, or return an empty DataFrame with ``template_df``'s schema if the table is missing."""
    return table.read(partitions) if table.exists() else template_df.limit(0)


def append_once(table: Table, rows: DataFrame, batch_no: int) -> None:
    """Append the rows unless the batch has already been committed."""
    if not table.has_batch(batch_no):
        table.append(rows, batch_no)


def insert_if_absent(
    table: Table, rows: DataFrame, keys: Sequence[str], batch_no: int
) -> None:
    """Append rows with new keys, using null-safe comparison. The keys must determine a row's partition."""
    if table.has_batch(batch_no):
        return
    if table.exists():
        existing_keys = table.read(table.partitions_of(rows)).select(
            struct(*keys).alias("known")
        )
        rows = rows.join(existing_keys, struct(*keys) == col("known"), "left_anti")
    table.append(rows, batch_no)


def upsert_sums(
    table: Table, sums: DataFrame, keys: Sequence[str], batch_no: int
) -> None:
    """Add each non-key column to the stored row with matching keys, or insert the row if there is no match."""
    if table.has_batch(batch_no):
        return
    sums = materialize(sums)
    partitions = table.partitions_of(sums)
    sum_exprs = (F.sum(name).alias(name) for name in sums.columns if name not in keys)
    table.replace(
        sums.unionByName(_read_partitions(table, partitions, sums))
        .groupBy(*keys)
        .agg(*sum_exprs),
        partitions,
        batch_no,
    )


def upsert(
    table: Table, changes: DataFrame, keys: Sequence[str], batch_no: int
) -> None:
    """Append rows that supersede stored rows with the same keys. Read current rows with ``read_latest_records``."""
    if table.has_batch(batch_no):
        return
    changes = changes.withColumn("batch_no", lit(batch_no))
    if table.exists() and batch_no % BATCHES_PER_COMPACTION == 0:
        table.write(
            get_first_per_key(
                changes.unionByName(table.read()), keys, [-col("batch_no")]
            ),
            batch_no,
        )
    else:
        table.append(changes, batch_no)


def read_latest_records(table: Table, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each key."""
    return get_first_per_key(table.read(), keys, [-col("batch_no")]).drop("batch_no")


def upsert_earliest_quotes(quotes: Table, snapshots: DataFrame, batch: Batch) -> None:
    """Upsert the earliest snapshot of each trade into a table partitioned by ``trade_date``.

    Each quote also records the batch that first inserted its trade (``first_batch``, ``first_step``), the batch
    of the retained row (``winning_batch``, ``winning_step``), and the trade's latest snapshot date.
    """
    if quotes.has_batch(batch.step):
        return
    audit_columns = {
        **dict.fromkeys(("first_batch", "winning_batch"), lit(batch.number)),
        "last_snapshot_date": col("snapshot_date"),
        **dict.fromkeys(("first_step", "winning_step"), lit(batch.step)),
    }
    incoming = with_trade_date(snapshots.withColumns(audit_columns))
    trade_dates = quotes.partitions_of(incoming)
    merged = deduplicate_trades(
        incoming.unionByName(_read_partitions(quotes, trade_dates, incoming)),
        order=[*DEDUP_ORDER, "winning_batch", "winning_step"],
        first_batch=F.min("first_batch"),
        first_step=F.min("first_step"),
        last_snapshot_date=F.max("last_snapshot_date"),
    )
    quotes.replace(merged, trade_dates, batch.step)


def get_changed_dates(quotes: Table, step: int) -> list[PartitionValue]:
    """Return the trade dates for which the latest merged batch inserted or replaced a quote."""
    return quotes.partitions_of(
        quotes.read_last_write().filter(col("winning_step") == step)
    )


def log_merge_metrics(merge_log: Table, quotes: Table, batch: Batch) -> None:
    """Record how many quotes the latest merged batch inserted and replaced."""
    if merge_log.has_batch(batch.step):
        return
    is_inserted = col("first_step") == batch.step
    is_upserted = col("winning_step") == batch.step
    counts = quotes.read_last_write().agg(
        lit(batch.number).alias("batch_no"),
        count_if(is_inserted).alias("n_inserted"),
        count_if(is_upserted & ~is_inserted).alias("n_replaced"),
    )
    merge_log.append(counts, batch.step)


def refresh_daily_ratio(ratios: Table, quotes: Table, batch_no: int) -> None:
    """Recompute the put-call ratio for the dates a batch changed. The table is unpartitioned, with one row per day."""
    if ratios.has_batch(batch_no):
        return
    changed_dates = get_changed_dates(quotes, batch_no)
    rows = compute_daily_ratio(with_maturity(quotes.read(changed_dates)))
    if ratios.exists():
        rows = rows.unionByName(
            ratios.read().filter(~col("trade_date").isin(changed_dates))
        )
    ratios.write(rows, batch_no)


def merge_quote_history(history: Table, snapshots: DataFrame, batch: Batch) -> None:
    """Maintain an SCD Type 2 history of each trade's earliest snapshot, in a table partitioned by ``trade_date``.

    A row is valid from ``winning_batch`` until batch ``replaced_in``, which is null for the current version.
    Batches may arrive out of order: a backdated batch rewrites history as if it had arrived on time.
    """
    if history.has_batch(batch.step):
        return
    audit_columns = {
        "winning_batch": lit(batch.number),
        "winning_step": lit(batch.step),
    }
    incoming = with_trade_date(snapshots.withColumns(audit_columns))
    trade_dates = history.partitions_of(incoming)
    candidates = incoming.unionByName(
        _read_partitions(history, trade_dates, incoming).drop("replaced_in")
    )
    earliest_per_batch = get_first_per_key(
        candidates, [*TRADE_KEY, "winning_batch"], [*DEDUP_ORDER, "winning_step"]
    )
    trade_window = Window.partitionBy(*TRADE_KEY).orderBy("winning_batch")
    sort_key = struct(*DEDUP_ORDER, "winning_batch")
    versions = (
        earliest_per_batch.withColumn(
            "wins", sort_key == F.min(sort_key).over(trade_window)
        )
        .filter("wins")
        .drop("wins")
    )
    history.replace(
        versions.withColumn("replaced_in", lead("winning_batch").over(trade_window)),
        trade_dates,
        batch.step,
    )


def refresh_features(
    features: Table,
    history: Table,
    closes: DataFrame,
    signal_values: DataFrame,
    batch: Batch,
) -> None:
    """Rebuild the feature rows for the dates a merged batch changed.

    A single new trade changes its date's put-call ratio, so each date is rebuilt in full. ``first_pcr``
    is the point-in-time ratio immediately after the row's batch was merged.
    """
    if features.has_batch(batch.step):
        return
    changed_dates = get_changed_dates(history, batch.step)
    versions = with_maturity(history.read(changed_dates))
    current_quotes = versions.filter(col("replaced_in").isNull())
    as_of_batches = current_quotes.select(
        "trade_date", col("winning_batch").alias("moment")
    ).distinct()
    is_valid_as_of = expr(
        "winning_batch <= moment AND (replaced_in IS NULL OR moment < replaced_in)"
    )
    volumes = (
        broadcast_or_salt_join(versions, as_of_batches, "trade_date")
        .filter(is_valid_as_of)
        .groupBy(*as_of_batches.columns)
        .agg(*side_volume_aggregates())
    )
    ratios = volumes.select(
        "trade_date",
        col("moment").alias("winning_batch"),
        put_call_volume_ratio().alias("first_pcr"),
    )
    rows = broadcast_or_salt_join(
        with_features(current_quotes, closes, signal_values),
        ratios,
        ["trade_date", "winning_batch"],
    )
    columns = (
        "row_id",
        *GROUP_KEY,
        "trade_date",
        *FEATURES,
        LABEL,
        "winning_batch",
        "first_pcr",
    )
    features.replace(rows.select(*columns), changed_dates, batch.step)


def append_scored_articles(
    scored_articles: Table,
    articles: DataFrame,
    underlyings: DataFrame,
    lexicon: DataFrame,
    batch: Batch,
) -> None:
    """Score new articles that have a timestamp and append them to a table partitioned by ``seen_date``.

    Each article produces one row per ticker it mentions, or a single row with a null ticker.
    """
    if scored_articles.has_batch(batch.step):
        return
    dated_articles = with_seen_date(articles.dropna(subset="seen_ts")).drop("seen_ts")
    existing_ids = _read_partitions(
        scored_articles, scored_articles.partitions_of(dated_articles), dated_articles
    ).select("article_id")
    new_articles = dated_articles.join(existing_ids, "article_id", "left_anti")
    tickers = match_tickers(new_articles, underlyings).select("article_id", "ticker")
    rows = score_titles(new_articles, lexicon).join(tickers, "article_id", "left")
    scored_articles.append(rows.withColumn("batch_no", lit(batch.number)), batch.step)


def refresh_daily_statistics(
    daily_stats: Table, scored_articles: Table, batch: Batch
) -> None:
    """Recompute statistics for the dates with new articles in the latest batch, using all their stored scores."""
    if daily_stats.has_batch(batch.step):
        return
    changed_dates = scored_articles.partitions_of(
        scored_articles.read_last_write().dropna(subset="ticker")
    )
    scores = scored_articles.read(changed_dates).dropna(subset="ticker")
    batch_ranges = scores.groupBy(*TICKER_DAY).agg(
        F.min("batch_no").alias("first_batch"), F.max("batch_no").alias("last_batch")
    )
    daily_stats.replace(
        daily_statistics(scores).join(batch_ranges, list(TICKER_DAY)),
        changed_dates,
        batch.step,
    )
