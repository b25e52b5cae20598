"""Distributed breadth-first directory listing, one tree level per pass.

Spark's built-in listing is held in driver memory, and its scans skip empty files. Here, executors list directories
through Arrow file systems, and each level is materialized in the shared directory.
"""

import logging
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemood.operators.sizing import get_shuffle_partitions
from strikemood.session import materialize
from strikemood.sources.folders import HadoopDirectory

logger = logging.getLogger(__name__)

# Maps supported Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_ENTRY_SCHEMA = "file_path string, length long, is_folder boolean"


def list_files_recursively(
    spark: SparkSession, root: str, subdir: str | None = None
) -> DataFrame | None:
    """List the relative ``file_path`` and ``length`` of files under ``root``, optionally limited to ``subdir``.

    Skips names that Spark's readers treat as hidden. Returns None if Arrow cannot access the root.
    """
    uri = _to_arrow_uri(HadoopDirectory(spark, root).uri())
    if uri is None:
        return None
    schema = to_arrow_schema(StructType.fromDDL(_ENTRY_SCHEMA))

    def list_children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for directory in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            entries = filesystem.get_file_info(
                fs.FileSelector(
                    f"{base_path.rstrip('/')}/{directory}", allow_not_found=True
                )
            )
            visible_entries = [
                entry for entry in entries if not _is_hidden(entry.base_name)
            ]
            paths = [
                f"{directory}/{entry.base_name}".lstrip("/")
                for entry in visible_entries
            ]
            is_dir_flags = [
                entry.type == fs.FileType.Directory for entry in visible_entries
            ]
            yield pa.record_batch(
                [paths, [entry.size for entry in visible_entries], is_dir_flags], schema
            )

    pending_dirs = spark.range(1, numPartitions=1).select(
        lit(subdir or "").alias("file_path")
    )
    levels = []
    while n_dirs := pending_dirs.count():
        repartitioned_dirs = pending_dirs.repartition(
            min(n_dirs, get_shuffle_partitions(pending_dirs)), "file_path"
        )
        levels.append(
            materialize(repartitioned_dirs.mapInArrow(list_children, _ENTRY_SCHEMA))
        )
        pending_dirs = levels[-1].filter("is_folder").select("file_path")
    return reduce(DataFrame.union, levels).filter(~col("is_folder")).drop("is_folder")


def _to_arrow_uri(uri: str) -> str | None:
    scheme, _, rest = uri.partition(":")
    if scheme not in ARROW_SCHEMES:
        return None
    arrow_uri = f"{ARROW_SCHEMES[scheme]}:{rest}"
    try:
        filesystem, base_path = fs.FileSystem.from_uri(arrow_uri)
        return (
            arrow_uri
            if filesystem.get_file_info(base_path).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException) as error:
        logger.warning("Arrow cannot open %s, so Spark lists it: %s", uri, error)
        return None


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or (name.startswith("_") and "=" not in name)
        or name.endswith("._COPYING_")
    )
