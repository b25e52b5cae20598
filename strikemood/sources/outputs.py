"""Versioned output tables.

Each write goes to a new ``version=<n>`` directory and is committed by a manifest listing the
directories in the new snapshot. As a result, a failed job leaves the previous snapshot readable,
reruns do not duplicate rows, and writes never delete files. Concurrent writes to the same table
are not supported.
"""

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from strikemood.operators.sizing import get_source_bytes
from strikemood.session import default_settings, new_scratch_path
from strikemood.sources.folders import HadoopDirectory

logger = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Tables are partitioned by date or hash bucket. Exceeding this in one batch suggests the wrong partition column.
MAX_PARTITIONS = 100_000
MIN_TASK_BYTES = 2**20
MAX_TASK_BYTES = 128 * 2**20

# These options preserve whitespace, empty strings, quotes, newlines and microseconds in a CSV round trip.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
WRITE_OPTIONS = {
    # A serialized model is a multi-megabyte row, and by default Parquet buffers 100 rows before checking page size.
    "parquet": {"parquet.page.size.row.check.min": "1"},
    "csv": {**_CSV, "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXXXX"},
}
READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV, "multiLine": "true", "lineSep": "\n", "nullValue": "\0"},
}

PartitionValue = date | int | None
CommitMarker = int | str | None


def _parallel_write_settings(df: DataFrame) -> dict[str, str]:
    """Return AQE settings that spread a write across all cores, since byte size does not reflect file open costs."""
    bytes_per_core = (
        get_source_bytes(df) // df.sparkSession.sparkContext.defaultParallelism
    )
    return {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }


def write_files(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    file_format: str,
    rebalance: bool = True,
    mode: str = "error",
) -> None:
    """Write plain data files with Hive-style partitioning."""
    settings = {}
    if partition_by and rebalance:
        settings = _parallel_write_settings(df)
        df = df.hint("rebalance", *partition_by)
    with default_settings(df.sparkSession, settings):
        df.write.options(**WRITE_OPTIONS[file_format]).partitionBy(*partition_by).save(
            path, file_format, mode
        )


@dataclass(frozen=True)
class Table:
    """A Parquet or CSV table that supports partition overwrites on its first partition column.

    A write can include a commit marker (``mark``), such as a batch ID, which is committed atomically with
    the data. A restarted job reads the marker to determine where to resume.

    Data is rebalanced before a write, so small partitions produce one file and skewed partitions are split
    across tasks. Tables with only a few partitions can skip this shuffle.
    """

    spark: SparkSession
    path: str
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    rebalance: bool = True

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._manifest())

    def mark(self) -> CommitMarker:
        """Return the marker of the latest commit."""
        return self._manifest().get("mark")

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, assuming commit markers are increasing batch IDs."""
        latest_batch_id = self.mark()
        return latest_batch_id is not None and latest_batch_id >= batch_id

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the current snapshot with its stored schema, optionally limited to the given partitions."""
        manifest = self._manifest()
        data_dirs = manifest.get("folders", [])
        return self._load(
            manifest,
            data_dirs if partitions is None else self._holding(data_dirs, partitions),
        )

    def read_last_write(self) -> DataFrame:
        """Read only the rows written by the latest commit."""
        manifest = self._manifest()
        data_dirs = [
            data_dir
            for data_dir in manifest.get("folders", [])
            if data_dir.split("/")[0] == manifest["version"]
        ]
        return self._load(manifest, data_dirs)

    def write(self, df: DataFrame, mark: CommitMarker = None) -> None:
        """Overwrite the table with ``df``."""
        self._publish(df, [], mark)

    def append(self, df: DataFrame, mark: CommitMarker = None) -> None:
        """Append ``df`` to the table."""
        self._publish(df, self._manifest().get("folders", []), mark)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[PartitionValue],
        mark: CommitMarker = None,
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions unchanged."""
        data_dirs = self._manifest().get("folders", [])
        self._publish(
            df, sorted(set(data_dirs) - set(self._holding(data_dirs, partitions))), mark
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the distinct values of the first partition column in ``df``."""
        values = df.select(self.partition_by[0]).distinct().take(MAX_PARTITIONS + 1)
        if len(values) > MAX_PARTITIONS:
            raise ValueError(
                f"{self.partition_by[0]} has over {MAX_PARTITIONS} values, too many to partition by"
            )
        return [value for (value,) in values]

    def _load(self, manifest: dict[str, Any], data_dirs: list[str]) -> DataFrame:
        if not manifest:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(manifest["schema"])
        reader = self.spark.read.schema(schema).options(
            basePath=self.path, **READ_OPTIONS[manifest["format"]]
        )
        # Cap listing parallelism; Spark would otherwise launch one task per directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism},
        ):
            df = reader.load(
                [f"{self.path}/{data_dir}" for data_dir in data_dirs],
                manifest["format"],
            )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _holding(
        self, data_dirs: list[str], partitions: Collection[PartitionValue]
    ) -> list[str]:
        values = {
            NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            data_dir for data_dir in data_dirs if data_dir.rpartition("=")[2] in values
        ]

    def _versions(self) -> list[int]:
        names = HadoopDirectory(self.spark, self.path).children()
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def _manifest(self) -> dict[str, Any]:
        for version in reversed(self._versions()):
            if text := HadoopDirectory(
                self.spark, f"{self.path}/version={version}"
            ).read_note(MANIFEST):
                return json.loads(text)
        return {}

    def _publish(
        self, df: DataFrame, retained_dirs: list[str], mark: CommitMarker
    ) -> None:
        version = f"version={max(self._versions(), default=0) + 1}"
        write_files(
            df,
            f"{self.path}/{version}",
            self.partition_by,
            self.file_format,
            self.rebalance,
        )
        version_dir = HadoopDirectory(self.spark, f"{self.path}/{version}")
        new_dirs = (
            [f"{version}/{name}" for name in version_dir.children() if "=" in name]
            if self.partition_by
            else [version]
        )
        manifest = {
            "version": version,
            "format": self.file_format,
            "mark": mark,
            "folders": retained_dirs + sorted(new_dirs),
            "schema": df.schema.jsonValue(),
        }
        version_dir.publish_note(MANIFEST, json.dumps(manifest))
        logger.info("published %s/%s", self.path, version)


class Workspace:
    """A job's output directory, with one table per subdirectory.

    ``output_dir`` defaults to a new path under the cluster's shared directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.path = output_dir or new_scratch_path(spark)

    def table(
        self,
        name: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        rebalance: bool = True,
    ) -> Table:
        """Return the named table, which may not exist yet. The optional arguments are not needed for reads."""
        return Table(
            self.spark, f"{self.path}/{name}", partition_by, file_format, rebalance
        )

    def save(self, name: str, df: DataFrame, **table_options: Any) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name, **table_options)
        table.write(df)
        return table.read()

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name`` for non-table output."""
        return f"{self.path}/{name}/{uuid.uuid4().hex}"

    def stage(
        self,
        name: str,
        input_fingerprint: str,
        build: Callable[[], DataFrame],
        **table_options: Any,
    ) -> DataFrame:
        """Read the named table, first rebuilding it unless its commit marker matches ``input_fingerprint``."""
        table = self.table(name, **table_options)
        if table.mark() == input_fingerprint:
            logger.info("%s is up to date", table.path)
        else:
            table.write(build(), mark=input_fingerprint)
        return table.read()
