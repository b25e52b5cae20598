"""Utilities for writing streams to tables and deduplicating them by key."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, window

from strikemood.operators.ordering import get_first_per_key
from strikemood.session import default_settings, materialize
from strikemood.sources.folders import HadoopDirectory
from strikemood.sources.outputs import Table
from strikemood.streaming.merges import append_once

# RocksDB keeps state off the executor heap. Expired state is evicted when new data arrives, not in a no-data batch.
STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Stream trigger settings. By default, the query processes all available files in one micro-batch and stops.

    With ``poll_seconds``, the query polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    poll_seconds: int | None = None


def run_stream(
    stream: DataFrame,
    table: Table,
    trigger_config: TriggerConfig,
    write_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Write each micro-batch's new and updated rows to a table.

    Rows are appended unless a custom ``write_batch`` is given. Progress and state are checkpointed next to
    the table, so the next call resumes from there. After a restart, Spark may replay the last batch with the
    same number, so ``write_batch`` must skip batches that are already committed.
    """
    write_batch = write_batch or partial(append_once, table)
    checkpoint_dir = f"{table.path}_progress"
    if (
        table.has_batch(0)
        and not HadoopDirectory(table.spark, checkpoint_dir).children()
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is gone, so new batches would be mistaken for those that the table holds"
        )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Materialize the micro-batch once; otherwise every action would recompute it and its state update.
        # Reading it back in the job's session restores adaptive query execution, which streaming disables.
        write_batch(materialize(batch_df, table.spark), batch_no)

    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(table.spark, STREAM_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint_dir)
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists():
        # No input yet. Write an empty batch, numbered before the first, so readers get a table with the right schema.
        write_batch(table.spark.createDataFrame([], stream.schema), -1)


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], state_ttl_seconds: float | None = None
) -> DataFrame:
    """Emit one row per key in the micro-batch where it first appears, and drop all later duplicates.

    ``dropDuplicates`` would shuffle all duplicates of a key to one task, whereas an aggregation combines them
    map-side. The state tracks each key's first and last batch timestamps, which are equal only for a new key.

    With ``state_ttl_seconds``, state is scoped to tumbling windows of that length and evicted when each window
    ends. A key is then emitted once per window, so the sink must skip keys it has already stored. The
    watermark follows processing time, so no row is dropped as late data.
    """
    timestamped = stream.withColumn("first_seen", current_timestamp())
    if state_ttl_seconds is not None:
        ttl_window = window("first_seen", f"{state_ttl_seconds} seconds")
        timestamped = timestamped.withWatermark("first_seen", "0 seconds").withColumn(
            "period", ttl_window
        )
        keys = [*keys, "period"]
    first_per_key = get_first_per_key(
        timestamped, keys, ["first_seen"], last_seen=F.max("first_seen")
    )
    return first_per_key.filter(col("first_seen") == col("last_seen")).select(
        *stream.columns
    )
