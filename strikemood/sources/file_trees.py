"""Read a directory tree of text files as one row per file or per line, without shuffling file contents."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    every,
    lit,
    min_by,
    monotonically_increasing_id,
    parse_url,
    replace,
    substr,
    try_validate_utf8,
    url_decode,
    when,
    xxhash64,
)

from strikemood.functions.parsing import is_filled, strip_bom_and_cr
from strikemood.session import Materializer, default_settings
from strikemood.sources.folders import HadoopDirectory
from strikemood.sources.listing import list_files_recursively
from strikemood.sources.tables import file_stream_reader

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# Identifies a file split, the byte range read by a single task.
FILE_SPLIT_KEY = ("file_path", "part_start")


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces the task count when listing directories and reading small files."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    return default_settings(
        spark, listing_conf | {"spark.sql.files.openCostInBytes": "256k"}
    )


def relative_path(spark: SparkSession, root: str, uri: Column | None = None) -> Column:
    """Return the URL-decoded path of ``uri`` relative to ``root``. The URI defaults to the row's source file."""
    uri = col("_metadata.file_path") if uri is None else uri
    path = url_decode(replace(parse_url(uri, lit("PATH")), lit("+"), lit("%2B")))
    prefix = HadoopDirectory(spark, root).absolute_path().rstrip("/") + "/"
    return substr(path, lit(len(prefix) + 1)).alias("file_path")


def _decode_file_text() -> Column:
    return try_validate_utf8(col("content").cast("string")).alias("file_text")


def _scan_files(
    spark: SparkSession, root: str, subdir: str | None, by_line: bool = False
) -> DataFrame:
    paths = (
        [root]
        if subdir is None
        else [f"{root}/{subdir}"] * (subdir in HadoopDirectory(spark, root).children())
    )
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    return (
        reader.text(paths, lineSep="\n")
        if by_line
        else reader.load(paths, "binaryFile", BINARY_FILE_SCHEMA)
    )


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a metadata-only fingerprint that changes when a file under ``paths`` is added, removed or modified."""
    files = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    n_files, digest = files.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files} files with digest {digest}"


def list_file_tree(
    spark: SparkSession, root: str, subdir: str | None = None
) -> DataFrame:
    """Recursively list the ``file_path`` and ``length`` of files under ``root``, optionally limited to ``subdir``.

    No files are opened. Listing runs on the executors, falling back to Spark's listing if Arrow cannot access the root.
    """
    if (listed_files := list_files_recursively(spark, root, subdir)) is not None:
        return listed_files
    scan = _scan_files(spark, root, subdir)
    uris = spark.createDataFrame([(uri,) for uri in scan.inputFiles()], "uri string")
    # Scans skip empty files, so they appear only in the file index.
    lengths = scan.select(relative_path(spark, root), "length")
    return (
        uris.select(relative_path(spark, root, col("uri")))
        .join(lengths, "file_path", "left")
        .fillna(0)
    )


def read_file_tree(
    spark: SparkSession,
    root: str,
    subdir: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read non-empty files as ``file_path`` and ``file_text``, skipping any larger than ``max_bytes`` if set.

    ``file_text`` is null for invalid UTF-8.
    """
    files = _scan_files(spark, root, subdir)
    files = files if max_bytes is None else files.filter(col("length") <= max_bytes)
    return files.select(relative_path(spark, root), _decode_file_text())


def scan_lines(
    spark: SparkSession, root: str, subdir: str | None, min_bytes: int
) -> DataFrame:
    """Read files of at least ``min_bytes`` as ``file_path, part_start, line``, letting Spark split them across tasks.

    ``line`` is null for invalid UTF-8.
    """
    lines = _scan_files(spark, root, subdir, by_line=True).filter(
        col("_metadata.file_size") >= min_bytes
    )
    line = strip_bom_and_cr(try_validate_utf8("value")).alias("line")
    return lines.select(
        relative_path(spark, root),
        col("_metadata.file_block_start").alias("part_start"),
        line,
    )


def number_lines(
    scanned_lines: DataFrame, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with a sequence ID in ``place`` (null for blank lines), and one metadata row per file split.

    The metadata contains ``header_line`` (the file's first non-blank line), ``is_readable`` (whether the whole file
    is valid UTF-8) and ``shift`` (the offset from ``place`` to a zero-based index over the file's non-blank lines).
    """
    # The ID increments only when evaluated, so place values are consecutive within a split.
    lines = materializer(
        scanned_lines.withColumn(
            "place", when(is_filled(col("line")), monotonically_increasing_id())
        )
    )
    split_stats = lines.groupBy(*FILE_SPLIT_KEY).agg(
        count("place").alias("n_lines"),
        F.max("place").alias("last"),
        min_by("line", "place").alias("opening"),
        every(col("line").isNotNull()).alias("is_readable"),
    )
    file_window = Window.partitionBy("file_path")
    return lines, split_stats.select(
        *FILE_SPLIT_KEY,
        min_by("opening", when(col("n_lines") > 0, col("part_start")))
        .over(file_window)
        .alias("header_line"),
        every("is_readable").over(file_window).alias("is_readable"),
        (
            F.sum("n_lines").over(file_window.orderBy("part_start")) - 1 - col("last")
        ).alias("shift"),
    )


def find_skipped_files(
    spark: SparkSession, root: str, loaded_files: DataFrame, subdir: str | None = None
) -> DataFrame:
    """Return files missing from ``loaded_files``. ``file_text`` is "" for empty files and null for unreadable ones."""
    return (
        list_file_tree(spark, root, subdir)
        .join(loaded_files.select("file_path").distinct(), "file_path", "left_anti")
        .select("file_path", when(col("length") == 0, "").alias("file_text"))
    )


def stream_file_tree(
    spark: SparkSession, root: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_path`` and ``file_text`` of files arriving under ``root``, regardless of modification time."""
    reader = file_stream_reader(spark, BINARY_FILE_SCHEMA, files_per_batch)
    files = reader.load(
        root, "binaryFile", recursiveFileLookup=True, ignoreCorruptFiles=True
    )
    return files.select(relative_path(spark, root), _decode_file_text())
