"""Size-aware join and repartitioning strategies."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from strikemood.session import materialize

# A lookup table is broadcast if its source files fit within SMALL_SOURCE_BYTES, or if it fits within
# both BROADCAST_BYTES and BROADCAST_ROWS once materialized.
SMALL_SOURCE_BYTES = 10 * 2**20
BROADCAST_BYTES = 32 * 2**20
BROADCAST_ROWS = 2_000_000
# A Parquet file up to this size is usually one row group, which only one task can read.
SPREAD_BYTES = 128 * 2**20
# Spark would coalesce the shuffle partitions of a file up to this size into fewer tasks than cores.
SPREAD_BY_KEY_BYTES = 8 * 2**20
# Rows per key that a task can process without becoming a straggler, and the cap on hot keys handled separately.
HOT_KEY_ROWS = 10_000
HOT_KEYS = 10_000
# Fraction that replicating a lookup table may add to a join's shuffle bytes, and the maximum number of salts.
SALTED_SHARE = 0.1
MAX_SALTS = 256
# Maximum rows plus array elements for a stored lookup table to be broadcast instead of salted.
MAX_BROADCAST_ENTRIES = 500_000


def get_source_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's sources from plan statistics, without triggering a job."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(scans.apply(index).stats().sizeInBytes()) for index in range(scans.size())
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _check_broadcast_size(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return the lookup, materialized if necessary, and whether it is small enough to broadcast.

    Spark overestimates aggregates of large tables and would shuffle the other side before learning the actual
    size. A small file can also explode into many rows. In both cases the lookup is materialized and measured first.
    """
    if get_source_bytes(lookup) <= SMALL_SOURCE_BYTES and not _has_generator(lookup):
        return lookup, True
    materialized = materialize(lookup)
    return (
        materialized,
        get_source_bytes(materialized) <= BROADCAST_BYTES
        and materialized.count() <= BROADCAST_ROWS,
    )


def _has_generator(df: DataFrame) -> bool:
    generate_pattern = (
        df.sparkSession._jvm.org.apache.spark.sql.catalyst.trees.TreePattern.GENERATE()
    )
    return df._jdf.queryExecution().analyzed().containsPattern(generate_pattern)


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow lookup table if it passes the size check."""
    lookup, is_small = _check_broadcast_size(lookup)
    return broadcast(lookup) if is_small else lookup


def broadcast_or_salt_join(
    df: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a narrow lookup table, scanning the DataFrame only once.

    A small lookup is broadcast. A large one is replicated across as many salts as its size allows, and the
    DataFrame's rows are hashed across those salts.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    lookup, is_small = _check_broadcast_size(lookup)
    if is_small:
        return df.join(broadcast(lookup), keys, how)
    n_salts = min(
        max(int(SALTED_SHARE * get_source_bytes(df) / get_source_bytes(lookup)), 2),
        MAX_SALTS,
    )
    return _salted_join(df, lookup, keys, how, df.columns, lit(n_salts))


def repartition_small_input(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a single small file across all cores before expensive per-row work. Other inputs are unchanged.

    Partitioning by ``keys`` lets a downstream aggregation on them skip its shuffle. However, rows are then
    shuffled without a map-side combine, so this is only done for very small files.
    """
    if (
        get_source_bytes(df) > (SPREAD_BY_KEY_BYTES if keys else SPREAD_BYTES)
        or len(df.inputFiles()) > 1
    ):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def join_key_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], row_count: str
) -> DataFrame:
    """Inner-join a DataFrame to a summary with one row per key, using null-safe equality.

    ``row_count`` names the summary column holding each key's row count. The hottest keys use a
    broadcast join to avoid shuffling their rows; the remaining keys use a shuffle join.
    """
    summary = materialize(summary.withColumnsRenamed({key: f"_{key}" for key in keys}))
    join_condition: Column = reduce(
        operator.and_, (col(key).eqNullSafe(col(f"_{key}")) for key in keys)
    )
    summary_keys = [f"_{key}" for key in keys]
    hot_keys = (
        summary.filter(col(row_count) > HOT_KEY_ROWS)
        .orderBy(desc(row_count), *summary_keys)
        .limit(HOT_KEYS)
    )
    hot_key_rows = df.join(broadcast(hot_keys), join_condition)
    remaining_rows = df.join(broadcast(hot_keys), join_condition, "left_anti").join(
        summary, join_condition
    )
    return hot_key_rows.unionByName(remaining_rows).drop(*summary_keys)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = (),
) -> DataFrame:
    """Join a potentially skewed DataFrame to a stored lookup table with one row per key.

    The lookup is broadcast if it is small in both bytes and entries. Otherwise rows are counted by key and
    only hot keys are salted, using a hash of the ``salt_by`` columns (all columns by default). Pass
    ``salt_by=None`` when there are no hot keys to skip the count.
    """
    if (
        get_source_bytes(lookup) <= SMALL_SOURCE_BYTES
        and _count_entries(lookup) <= MAX_BROADCAST_ENTRIES
    ):
        return df.join(broadcast(lookup), list(keys), how)
    if salt_by is None:
        return df.join(lookup, list(keys), how)
    salt_counts = df.groupBy(*keys).agg(ceil(count("*") / HOT_KEY_ROWS).alias("_salts"))
    hot_keys = broadcast(
        salt_counts.filter(col("_salts") > 1)
        .orderBy(desc("_salts"), *keys)
        .limit(HOT_KEYS)
    )
    n_salts = least(coalesce("_salts", lit(1)), lit(get_shuffle_partitions(df)))
    join_sides = (side.join(hot_keys, list(keys), "left") for side in (df, lookup))
    return _salted_join(*join_sides, list(keys), how, salt_by or df.columns, n_salts)


def _count_entries(lookup: DataFrame) -> int:
    array_sizes = (
        zeroifnull(array_size(name))
        for name, dtype in lookup.dtypes
        if dtype.startswith("array")
    )
    return lookup.agg(F.sum(sum(array_sizes, lit(1)))).first()[0] or 0


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str,
    salt_by: Sequence[str],
    n_salts: Column,
) -> DataFrame:
    salted = df.withColumn("_salt", pmod(xxhash64(*salt_by), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated_lookup.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
