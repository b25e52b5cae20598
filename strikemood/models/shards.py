"""Pack each group's rows into bounded-size shards, so that no task has to load an entire group."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    stddev_pop,
    struct,
    xxhash64,
)

from strikemood.models.cases import feature_array
from strikemood.models.preparation import feature_names
from strikemood.operators.sizing import broadcast_or_salt_join
from strikemood.session import Materializer
from strikemood.study import FEATURES, LABEL

# Sentinel for rows with no assigned fold. Also used as the holdout fold when fitting on all rows.
NO_FOLD = 0


class Shard(NamedTuple):
    """A subset of one group's rows, sorted by sample ID."""

    sample_ids: np.ndarray
    folds: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> "Shard":
        """Deserialize a shard from a single-row Arrow table."""
        sample_ids, folds, labels, x = (
            table[name][0].values.to_numpy(False) for name in cls._fields
        )
        return cls(sample_ids, folds, labels, x.reshape(len(labels), -1))

    def inputs(self, row_mask: np.ndarray, signal_subset: str) -> np.ndarray:
        """Return the feature matrix for the selected rows and signal subset."""
        return self.x[row_mask][
            :, [FEATURES.index(name) for name in feature_names(signal_subset)]
        ]


def with_default_fold(df: DataFrame) -> DataFrame:
    """Add a ``fold_no`` column set to ``NO_FOLD`` if the column is missing."""
    return df if "fold_no" in df.columns else df.withColumn("fold_no", lit(NO_FOLD))


def pack_shards(
    df: DataFrame,
    group_keys: Sequence[str],
    rows_per_shard: int,
    materializer: Materializer,
) -> tuple[DataFrame, DataFrame]:
    """Return the shards (one row per group and ``shard_no``) and per-group ``n_rows, n_shards, price_mean, price_std``.

    Rows are hash-partitioned by ``sample_id``, so shards are deterministic and hold up to roughly ``rows_per_shard`` rows.
    """
    df = materializer(
        with_default_fold(df).select(
            *group_keys,
            "sample_id",
            "fold_no",
            LABEL,
            feature_array(FEATURES).alias("x"),
        )
    )
    group_stats_df = materializer(
        df.groupBy(*group_keys).agg(
            count("*").alias("n_rows"),
            ceil(count("*") / rows_per_shard).alias("n_shards"),
            avg(LABEL).cast("float").alias("price_mean"),
            stddev_pop(LABEL).cast("float").alias("price_std"),
        )
    )
    shards_df = (
        broadcast_or_salt_join(df, group_stats_df, group_keys)
        .groupBy(
            *group_keys, pmod(xxhash64("sample_id"), col("n_shards")).alias("shard_no")
        )
        .agg(
            sort_array(collect_list(struct("sample_id", "fold_no", LABEL, "x"))).alias(
                "rows"
            )
        )
    )
    array_exprs = (
        "rows.sample_id AS sample_ids",
        "rows.fold_no AS folds",
        f"rows.{LABEL} AS labels",
        "flatten(rows.x) AS x",
    )
    return (
        materializer(shards_df.selectExpr(*group_keys, "shard_no", *array_exprs)),
        group_stats_df,
    )
