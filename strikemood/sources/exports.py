"""Partitioned CSV exports that external tools can read without a manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.session import materialize
from strikemood.sources.folders import HadoopDirectory
from strikemood.sources.outputs import READ_OPTIONS, write_files


def export_csv(
    df: DataFrame, export_dir: str, partition_by: Sequence[str]
) -> DataFrame:
    """Append missing rows to a CSV export and read back the full export.

    The export is idempotent: reruns and restarts after a failure do not duplicate rows.
    Partitions absent from ``df`` are left untouched. Files are never deleted: if an affected partition contains
    stale rows, this raises ``FileExistsError`` without writing, and a new export directory is required.
    """
    spark = df.sparkSession

    def read_export() -> DataFrame:
        return (
            spark.read.schema(df.schema)
            .options(**READ_OPTIONS["csv"])
            .csv(export_dir)
            .select(*df.columns)
        )

    missing_df = df
    if HadoopDirectory(spark, export_dir).children():
        affected_df = broadcast_or_salt_join(
            read_export(),
            df.select(*partition_by).distinct(),
            partition_by,
            "left_semi",
        )
        existing_df = materialize(affected_df.select(*df.columns))
        if not existing_df.exceptAll(df).isEmpty():
            raise FileExistsError(
                f"{export_dir} holds rows that are no longer current; export to a new folder"
            )
        missing_df = df.exceptAll(existing_df)
    write_files(missing_df, export_dir, partition_by, "csv", mode="append")
    return read_export()
