"""Order-dependent operations on groups that may be too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    col,
    count,
    floor,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from strikemood.operators.sizing import broadcast_or_salt_join, get_shuffle_partitions
from strikemood.session import materialize


def get_first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the first row per key, plus any extra aggregates over the key's rows. Null keys compare equal.

    Partial aggregation shuffles only one row per key and input partition, regardless of skew.
    All input columns are retained, so select the required ones first.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    first_row = min_by(struct(*value_cols), struct(*order)).alias("_first")
    aggregated = df.groupBy(*keys).agg(
        first_row, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return aggregated.select(*keys, "_first.*", *extra_aggs).select(
        *dict.fromkeys([*df.columns, *extra_aggs])
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add each measure's running total as ``<name>`` and its group total as ``<name>_total``.

    A plain window would sort each group in a single task. Instead, the rows are range-partitioned,
    and each partition is prefixed with an offset row holding the sums of the preceding partitions.
    The partitions are materialized because Spark determines range boundaries by sampling.
    """
    range_partitioned = df.withColumns(dict(measures)).repartitionByRange(*keys, *order)
    partitioned = materialize(
        range_partitioned.withColumn("_slice", spark_partition_id())
    )

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums = partitioned.groupBy(*keys, "_slice").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets = partition_sums.select(
        *keys,
        "_slice",
        lit(True).alias("_opening"),
        *(F.sum(name).over(preceding_window).alias(name) for name in measures),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )

    partition_window = Window.partitionBy(*keys, "_slice").orderBy(
        asc_nulls_last("_opening"), *order
    )
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        column: F.sum(column).over(running_window)
        for name in measures
        for column in (name, f"{name}_total")
    }
    combined = partitioned.unionByName(offsets, allowMissingColumns=True)
    running_totals = combined.repartitionById(
        get_shuffle_partitions(df), "_slice"
    ).withColumns(sums)
    return running_totals.filter(col("_opening").isNull()).drop("_slice", "_opening")


def with_position(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the 1-based row number per non-null key, and ``position_total``, the key's row count.

    Equivalent to a running count, but avoids a second shuffle: rows are numbered within sorted range
    partitions, then adjusted by a single offset per group and partition.
    """
    ordered = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    id_cols = {
        "_slice": spark_partition_id(),
        "position": monotonically_increasing_id(),
    }
    numbered = materialize(ordered.withColumns(id_cols))

    group_window = Window.partitionBy(*keys)
    partition_stats = numbered.groupBy(*keys, "_slice").agg(
        count("*").alias("n_rows"), F.max("position").alias("last")
    )
    offsets = partition_stats.select(
        *keys,
        "_slice",
        (F.sum("n_rows").over(group_window.orderBy("_slice")) - col("last")).alias(
            "_shift"
        ),
        F.sum("n_rows").over(group_window).alias("position_total"),
    )
    return broadcast_or_salt_join(numbered, offsets, [*keys, "_slice"]).select(
        *df.columns,
        (col("position") + col("_shift")).alias("position"),
        "position_total",
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named exact quantiles of a column for each group with at least one non-null value.

    Quantile p is linearly interpolated at zero-based position p(n - 1) of the n sorted values.
    Unlike Spark's built-in exact percentile, this does not hold all of a group's distinct values in one task.
    """
    value_counts = df.filter(col(column).isNotNull()).groupBy(*keys, column).count()
    cumulative_counts = with_running_totals(
        value_counts, keys, [column], {"reached": col("count")}
    )

    def interpolate_quantile(p: float) -> Column:
        position = (col("reached_total") - 1) * p
        lower = F.min(when(col("reached") > floor(position), col(column)))
        upper = F.min(when(col("reached") > ceil(position), col(column)))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative_counts.groupBy(*keys).agg(
        *(interpolate_quantile(p).alias(name) for name, p in quantiles.items())
    )
