"""Spark session configuration, shared storage and lineage truncation."""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
# Shuffle files are not reused once a table is written, so Spark can clean them up immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Number of active default_settings contexts per (session, config key).
_conf_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_conf_ref_counts_lock = threading.Lock()


class Materializer(Protocol):
    """A callable that writes a DataFrame to an optionally partitioned table and reads it back."""

    def __call__(self, rows: DataFrame, *partition_by: str) -> DataFrame: ...


def build_session(app_name: str = "strikemood") -> SparkSession:
    """Build the SparkSession for the CLI. Master, memory and partition counts come from spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Each stage allocates a broadcast block for its task binary, and model fitting runs thousands of small stages.
        .config("spark.broadcast.blockSize", "256k")
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONF_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strikemood-"))
    return spark.sparkContext.getCheckpointDir()


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared directory. MLlib also uses it to truncate long lineages."""
    shared_dir = get_shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/strikemood-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared directory, where it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and gives the optimizer accurate size statistics.
    The table is read back in the DataFrame's own session unless a ``reader`` session is given.
    """
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession), reader)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` for temporary tables scoped to this context.

    The tables are written to a dedicated directory that is deleted on exit.
    """
    scratch_dir = new_scratch_path(spark)
    try:
        yield lambda rows, *partition_by: _materialize_to_parquet(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", partition_by=partition_by
        )
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _materialize_to_parquet(
    rows: DataFrame,
    path: str,
    reader: SparkSession | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    output_df = rows.hint("rebalance", *partition_by) if partition_by else rows
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        output_df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding those already set on the session.

    Settings are session-wide. When contexts overlap across threads, the first value stays in effect
    until the last context exits.
    """
    with _conf_ref_counts_lock:
        managed_keys = [
            key
            for key in settings
            if _conf_ref_counts[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not _conf_ref_counts[spark, key]:
                spark.conf.set(key, settings[key])
            _conf_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _conf_ref_counts_lock:
            for key in managed_keys:
                _conf_ref_counts[spark, key] -= 1
                if not _conf_ref_counts[spark, key]:
                    del _conf_ref_counts[spark, key]
                    spark.conf.unset(key)
