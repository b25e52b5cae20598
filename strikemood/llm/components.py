"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), in DataFrame operations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from strikemood.operators.sizing import join_lookup
from strikemood.session import materialize, scratch_tables

# Coalesce graphs with at most this many edges to one partition to avoid a shuffle.
ONE_TASK_EDGES = 200_000
# A star graph contracts in two iterations under the same ranking, so each ranking is reused for this many.
_STEPS_PER_RANKING = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node connected to another node by a ``left, right`` edge.

    Each component is labelled with one of its node ids. In each iteration, every node is relabelled to the node
    with the lowest pseudo-random rank among itself and its neighbours, and nodes with the same label are merged.
    The expected number of iterations is logarithmic for any graph, and each is materialized in shared storage.
    """
    with scratch_tables(edges.sparkSession) as checkpoint:
        edges = checkpoint(_canonicalize_edges(edges))
        label_maps = []
        while n_edges := edges.count():
            edges = edges.coalesce(1) if n_edges <= ONE_TASK_EDGES else edges
            label_maps.append(
                checkpoint(
                    _min_rank_neighbours(
                        edges, seed=len(label_maps) // _STEPS_PER_RANKING
                    )
                )
            )
            edges = checkpoint(
                _canonicalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(edges, "left", label_maps[-1]),
                        "right",
                        label_maps[-1],
                    )
                )
            )
        if not label_maps:
            return materialize(edges.toDF("node", "component"))
        labels_df = label_maps.pop()
        while label_maps:
            labels_df = checkpoint(_relabel_nodes(label_maps.pop(), "name", labels_df))
        return materialize(labels_df.select("node", col("name").alias("component")))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered_df = edges.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return ordered_df.filter(col("left") != col("right")).distinct()


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank(column: str) -> Column:
        return xxhash64(lit(seed), column)

    min_rank_node = when(rank("left") < rank("right"), col("left")).otherwise(
        col("right")
    )
    candidates_df = edges.select(
        explode(array("left", "right")).alias("node"), min_rank_node.alias("name")
    )
    return candidates_df.groupBy("node").agg(min_by("name", rank("name")).alias("name"))


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    lookup_df = labels_df.select(
        col("node").alias(column), col("name").alias("new_name")
    )
    joined_df = join_lookup(df, lookup_df, [column], "left")
    return joined_df.withColumn(column, coalesce("new_name", column)).drop("new_name")
