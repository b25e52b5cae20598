"""Weighted hash sharding over a hierarchy of regions, racks and shards.

Each row is routed down the tree, selecting a child at each level by comparing hash-derived exponential variates, as
in CRUSH's straw buckets (Weil et al., 2006). CRUSH samples each level independently, so increasing a shard's weight
also moves rows to its siblings. Here a child's arrival time is conditioned on its parent's (Maddison, Tarlow and
Minka, 2014): it is the parent's time plus the difference between the child's variate and the smallest sibling
variate. Shards therefore receive rows in proportion to their weights, and a row only moves into a subtree whose
weight increased or out of one whose weight decreased.

Only native DataFrame operations are used; no Python runs on the executors.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_distinct,
    from_json,
    get,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    transform,
    when,
    xxhash64,
)

from strikemood.llm.documents import let
from strikemood.operators.ordering import with_position
from strikemood.session import scratch_tables

LEVELS = ("region", "rack", "shard")


@dataclass(frozen=True)
class ShardTree:
    """Shard topology with ``weights`` indexed by shard id. Shards are grouped in order into racks, then regions.

    A shard with weight 0 receives no rows, so it can be decommissioned without renumbering the others.
    """

    weights: Sequence[float]
    shards_per_rack: int = 5
    racks_per_region: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        object.__setattr__(self, "weights", tuple(map(float, self.weights)))
        if not any(self.weights) or not all(
            0 <= weight < math.inf for weight in self.weights
        ):
            raise ValueError(
                "weights must be finite and not negative, and one at least must be positive"
            )
        if min(self.shards_per_rack, self.racks_per_region) < 1:
            raise ValueError("a rack needs room for a shard, and a region for a rack")

    def grown(self, weight: float = 1.0) -> "ShardTree":
        """Return a copy of the tree with one shard appended. Rows only move to the new shard."""
        return replace(self, weights=(*self.weights, weight))

    def span(self, level: int) -> int:
        """Return the maximum number of shards under a node at this level."""
        return (self.shards_per_rack * self.racks_per_region, self.shards_per_rack, 1)[
            level
        ]

    def fan_out(self, level: int) -> int:
        """Return the number of nodes per parent at this level."""
        return (
            self.span(level - 1) // self.span(level)
            if level
            else math.ceil(len(self.weights) / self.span(0))
        )

    def even_weights(self, level: int) -> list[float | None]:
        """Return the uniform shard weight of each node at this level, or None where its shard weights differ."""
        padded = self.weights + (0.0,) * (-len(self.weights) % self.span(0))
        span = self.span(level)
        subtrees = (
            padded[start : start + span] for start in range(0, len(padded), span)
        )
        return [weights[0] if len(set(weights)) == 1 else None for weights in subtrees]


def locate_shard(key: Column, tree: ShardTree) -> Column:
    """Return the ``region, rack, shard`` struct for a key. The result depends only on the key and the tree.

    Keys are hashed as strings, so changing the integer width does not move rows. Null is a valid key.
    """

    def select_shard(key_hash: Column) -> Column:
        selected = _select_weighted_child(key_hash, tree, 0, None)
        for level in range(1, len(LEVELS)):
            selected = _select_child_of(key_hash, tree, level, selected)
        return selected["node"]

    def build_path(shard: Column) -> Column:
        return struct(
            *(
                (shard / tree.span(level)).cast("int").alias(name)
                for level, name in enumerate(LEVELS)
            )
        )

    return let(let(_key_hash(key, tree), select_shard), build_path)


def assign_shards(
    docs: DataFrame, tree: ShardTree, key: str = "doc_id", then_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``region, rack, shard`` and ``slot``, a contiguous zero-based position within the shard, to every row.

    Slots are ordered by a seeded hash of the key. Rows with the same key, including duplicate rows and null keys, get
    adjacent slots in one shard, ordered by the ``then_by`` columns. Text does not affect the assignment, so null,
    empty and long texts pass through unchanged. Existing columns with the four new names are overwritten, and empty
    input gives an empty result. Slots are assigned in slices, so no task holds a whole shard or all rows for a key.
    """
    doc = col("doc")
    sort_cols = {"lot": _key_hash(doc[key], tree), "key": doc[key]}
    sort_cols |= {f"then{i}": doc[name] for i, name in enumerate(then_by)}
    sort_cols["row_no"] = monotonically_increasing_id()
    sharded_df = docs.select(struct("*").alias("doc")).withColumns(
        {"path": locate_shard(doc[key], tree), **sort_cols}
    )
    with scratch_tables(docs.sparkSession) as store:
        numbered_df = with_position(
            store(sharded_df.select("doc", "path.*", *sort_cols)),
            ["shard"],
            list(sort_cols),
        )
    for name in LEVELS:
        doc = doc.withField(name, col(name))
    return numbered_df.select(inline(array(doc.withField("slot", col("position") - 1))))


def write_shards(
    docs: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> DataFrame:
    """Write the rows as Parquet to the new directory ``path``, partitioned by ``region=/rack=/shard=``.

    Reading a shard's files in order of their first slot yields its rows in slot order. Returns
    ``region, rack, shard, n_rows, n_files`` for each non-empty shard, computed from the written files.
    """
    sharded_df = assign_shards(docs, tree, key)
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        *LEVELS, "slot"
    )
    sorted_df.write.partitionBy(*LEVELS).parquet(path)
    output_df = (
        docs.sparkSession.read.schema(sharded_df.schema)
        .parquet(path)
        .select(*LEVELS, "_metadata.file_path")
    )
    return output_df.groupBy(*LEVELS).agg(
        count("*").alias("n_rows"), count_distinct("file_path").alias("n_files")
    )


def plan_moves(
    docs: DataFrame, old_tree: ShardTree, new_tree: ShardTree, key: str = "doc_id"
) -> DataFrame:
    """Return the key and ``from_shard, to_shard`` for every row whose shard differs between the two trees."""
    shards = {
        "from_shard": locate_shard(col(key), old_tree)["shard"],
        "to_shard": locate_shard(col(key), new_tree)["shard"],
    }
    return (
        docs.select(key)
        .withColumns(shards)
        .filter(col("from_shard") != col("to_shard"))
    )


def _key_hash(key: Column, tree: ShardTree) -> Column:
    return xxhash64(lit(tree.seed).cast("long"), key.cast("string"))


def _exponential_variate(key_hash: Column, level: int, node: Column) -> Column:
    """Derive a standard exponential variate from 53 bits of a hash."""
    bits = shiftrightunsigned(xxhash64(key_hash, lit(level), node), 11)
    return -log((bits + 1) / 2.0**53)


def _select_child_of(
    key_hash: Column, tree: ShardTree, level: int, parent: Column
) -> Column:
    return let(
        parent,
        lambda bound_parent: _select_weighted_child(
            key_hash, tree, level, bound_parent
        ),
    )


def _select_weighted_child(
    key_hash: Column, tree: ShardTree, level: int, parent: Column | None
) -> Column:
    """Return ``score, node, time`` for the child of ``parent`` (None for the root) with the lowest weighted time.

    A subtree with uniform weights is scored from a single variate. Only non-uniform subtrees are scored recursively.
    """
    first_child = lit(0) if parent is None else parent["node"] * tree.fan_out(level)
    # Spark constant-folds this into one literal, whereas a list would be sent element by element.
    weights = from_json(lit(json.dumps(tree.even_weights(level))), "array<double>")

    def score_candidate(candidate: Column) -> Column:
        weight = get(weights, candidate["node"])
        score = when(weight > 0, candidate["time"] / weight).when(weight == 0, math.inf)
        if None in tree.even_weights(level):
            score = score.otherwise(
                _select_weighted_child(key_hash, tree, level + 1, candidate)["score"]
            )
        return struct(
            score.alias("score"),
            candidate["node"].alias("node"),
            candidate["time"].alias("time"),
        )

    def build_candidates(variates: Column) -> Column:
        def build_candidate(variate: Column, index: Column) -> Column:
            arrival_time = (
                variate
                if parent is None
                else parent["time"] + (variate - array_min(variates))
            )
            return struct(
                (first_child + index).alias("node"), arrival_time.alias("time")
            )

        return transform(variates, build_candidate)

    nodes = sequence(first_child, first_child + (tree.fan_out(level) - 1))
    variates = transform(
        nodes,
        lambda node: _exponential_variate(key_hash, level, node) / tree.span(level),
    )
    return array_min(transform(let(variates, build_candidates), score_candidate))
