"""Find the remaining edges between the near-duplicate groups built by a cheap first pass.

Each line that could match another group is compared once with that group's lines. The search is exact, so
comparisons scale with a group's size times its number of near misses; only the resulting edges are shuffled.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    split,
    struct,
    try_divide,
    xxhash64,
)

from strikemood.llm.components import connected_components
from strikemood.llm.line_likeness import (
    PARITY_LANES,
    LineSimilarity,
    allowed_edits,
    fingerprints_match,
    is_near_duplicate,
)
from strikemood.operators.sizing import join_lookup
from strikemood.session import Materializer, default_settings, materialize

# Number of preceding buckets tracked per line and per group, used to skip duplicate (line, group) pairs.
_MAX_TRACKED_BUCKETS = 8
# The few remaining candidate lines get wider fingerprints.
_LANE_COLUMNS = [f"lane{i}" for i in range(4 * PARITY_LANES)]
# The JVM doesn't JIT-compile methods above this size, so long join conditions would be interpreted for every pair.
_CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}


class MergeCandidates(NamedTuple):
    """The entries of buckets shared by multiple groups, and all member lines of those groups."""

    entries: DataFrame
    members: DataFrame


def find_merge_candidates(
    candidate_entries: DataFrame,
    lines: DataFrame,
    groups: DataFrame,
    store: Materializer,
) -> MergeCandidates:
    """Find groups that share a bucket, treating ungrouped lines as singleton groups.

    Takes ``line_id, bucket`` entries, encoded lines and ``node, component`` group assignments.
    """
    sizes = store(groups.groupBy("component").count())
    sized_groups = join_lookup(
        groups.withColumnRenamed("node", "line_id"), sizes, ["component"]
    )
    group = struct(
        coalesce("count", lit(1)).alias("size"),
        coalesce("component", "line_id").alias("name"),
    )
    labels = store(
        lines.select("line_id")
        .join(sized_groups, "line_id", "left")
        .select("line_id", group.alias("group"))
    )

    entries = candidate_entries.select("line_id", "bucket").join(labels, "line_id")
    bucket_groups = entries.select("bucket", "group").distinct()
    buckets = bucket_groups.groupBy("bucket").agg(
        count("*").alias("n_groups"), F.max("group").alias("largest")
    )
    entries = store(
        join_lookup(entries, store(buckets.filter(col("n_groups") > 1)), ["bucket"])
    )
    candidate_labels = join_lookup(
        labels, store(entries.select("group").distinct()), ["group"]
    )
    members = store(
        lines.select("line_id", "spelling", "fingerprint").join(
            candidate_labels, "line_id"
        )
    )
    return MergeCandidates(
        entries, store(members.join(_wide_parity_fingerprints(members), "line_id"))
    )


def _wide_parity_fingerprints(lines: DataFrame) -> DataFrame:
    """Return ``line_id, n_words`` and lanes whose Hamming distance approximates the number of differing words.

    Each occurrence of a word is hashed separately, so repeated words don't cancel out.
    """
    counts = lines.select("line_id", explode(split("spelling", "")).alias("word"))
    counts = counts.groupBy("line_id", F.ascii("word").alias("word")).count()
    occurrences = counts.withColumn("repeat", explode(sequence(lit(1), "count")))
    bits = occurrences.select(
        "line_id",
        pmod(F.hash("word", "repeat"), lit(64 * len(_LANE_COLUMNS))).alias("bit"),
    )
    lane_exprs = (
        f"bit_xor(if(bit >> 6 = {i}, 1L << bit, 0)) AS {lane}"
        for i, lane in enumerate(_LANE_COLUMNS)
    )
    return bits.groupBy("line_id").agg(
        count("*").alias("n_words"), *map(expr, lane_exprs)
    )


def find_candidate_groups(
    candidates: MergeCandidates,
    similarity: LineSimilarity,
    store: Materializer,
    tile_rows: int,
) -> DataFrame:
    """Return ``line_id, visited`` for each larger group that shares a bucket with a line and may contain a match.

    Groups are pruned using a fingerprint summary: the bitwise AND and OR over all members, the longest line's
    fingerprint, and the maximum number of extra bits any member sets beyond it. The last two still reject unrelated
    lines when the group is large. Near-duplicates share many buckets, so a (line, group) pair is skipped if it is
    known to share an earlier one.
    """
    longest_line = F.max(
        struct("n_words", *(col(lane).alias(f"base_{lane}") for lane in _LANE_COLUMNS))
    ).alias("base")
    base_fingerprints = store(
        candidates.members.groupBy("group")
        .agg(longest_line)
        .select("group", "base.*")
        .drop("n_words")
    )
    n_extra_bits = expr(
        " + ".join(f"bit_count({lane} & ~base_{lane})" for lane in _LANE_COLUMNS)
    )
    members_with_base = join_lookup(
        candidates.members, base_fingerprints, ["group"], salt_by=["line_id"]
    )
    summaries = members_with_base.groupBy(col("group").alias("visited")).agg(
        F.max(n_extra_bits).alias("most_beyond"),
        *(first(f"base_{lane}").alias(f"base_{lane}") for lane in _LANE_COLUMNS),
        F.min("n_words").alias("shortest"),
        F.max("n_words").alias("longest"),
        *(bit_and(lane).alias(f"all_{lane}") for lane in _LANE_COLUMNS),
        *(bit_or(lane).alias(f"any_{lane}") for lane in _LANE_COLUMNS),
    )

    def collect_preceding_buckets(*partition_cols: Column | str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy("bucket")
            .rowsBetween(-_MAX_TRACKED_BUCKETS, -1)
        )
        return collect_list("bucket").over(window)

    bucket_groups = candidates.entries.select(
        "bucket", "n_groups", col("group").alias("visited")
    ).distinct()
    targets = bucket_groups.select(
        "bucket",
        "visited",
        _assign_tile("visited", "n_groups", tile_rows).alias("tile"),
        collect_preceding_buckets(
            "visited", _assign_tile("bucket", "visited.size", tile_rows)
        ).alias("group_earlier"),
    )
    probes = candidates.entries.filter(col("group") != col("largest")).withColumn(
        "earlier", collect_preceding_buckets("line_id")
    )
    probes = probes.join(
        candidates.members.select("line_id", "n_words", *_LANE_COLUMNS), "line_id"
    )
    probes = probes.withColumn("tile", _explode_tiles("n_groups", tile_rows))
    pairs = probes.join(
        join_lookup(targets, store(summaries), ["visited"], salt_by=["bucket"]),
        ["bucket", "tile"],
    )
    pairs = pairs.filter(col("group") < col("visited"))

    max_match_length = least(
        "longest", ceil(try_divide("n_words", lit(max(similarity.min_similarity, 0.0))))
    )
    max_edits = allowed_edits(greatest("n_words", max_match_length), similarity)
    length_diff = expr("greatest(shortest - n_words, n_words - longest, 0)")
    min_hamming = sum(
        expr(f"bit_count(({lane} & ~any_{lane}) | (~{lane} & all_{lane}))")
        for lane in _LANE_COLUMNS
    )
    min_hamming = greatest(min_hamming, n_extra_bits - col("most_beyond"))
    is_within_bounds = (length_diff <= max_edits) & (
        min_hamming + length_diff <= 2 * max_edits
    )
    is_first = ~arrays_overlap("earlier", "group_earlier")
    return pairs.filter(is_within_bounds & is_first).select("line_id", "visited")


def find_candidate_pairs(
    candidate_groups: DataFrame,
    candidates: MergeCandidates,
    similarity: LineSimilarity,
    tile_rows: int,
) -> DataFrame:
    """Pair each line with possible matches in its candidate groups, returning both group IDs and encoded lines."""
    probes = candidate_groups.distinct().join(candidates.members, "line_id")
    probes = probes.withColumn("tile", _explode_tiles("visited.size", tile_rows)).alias(
        "own"
    )
    targets = candidates.members.withColumn(
        "tile", _assign_tile("line_id", "group.size", tile_rows)
    ).alias("other")
    hamming_distance = sum(
        expr(f"bit_count(own.{lane} ^ other.{lane})") for lane in _LANE_COLUMNS
    )
    max_edits = allowed_edits(greatest("own.n_words", "other.n_words"), similarity)
    conditions = [
        col("own.visited.name") == col("other.group.name"),
        col("own.tile") == col("other.tile"),
        fingerprints_match(
            col("own.fingerprint"), col("other.fingerprint"), similarity
        ),
        hamming_distance + expr("abs(own.n_words - other.n_words)") <= 2 * max_edits,
    ]
    pairs = probes.join(targets.hint("merge"), conditions)
    group_pairs = pairs.select(
        "own.group.name", "other.group.name", "own.spelling", "other.spelling"
    )
    return group_pairs.toDF("left", "right", "left_words", "right_words")


def find_group_edges(
    pairs: DataFrame, similarity: LineSimilarity, store: Materializer
) -> DataFrame:
    """Return distinct ``left, right`` edges between groups connected by a verified near-duplicate pair."""
    edges = pairs.filter(
        is_near_duplicate(col("left_words"), col("right_words"), similarity)
    )
    with default_settings(pairs.sparkSession, _CODEGEN_LIMIT_CONF):
        return store(edges.select("left", "right").distinct())


def merge_groups(groups: DataFrame, group_edges: DataFrame) -> DataFrame:
    """Merge the groups connected by ``group_edges`` and return the updated ``node, component`` assignments."""
    components = connected_components(group_edges)
    remapped = join_lookup(
        groups, components.toDF("component", "name"), ["component"], "left"
    )
    new_nodes = components.join(groups, "node", "left_anti")
    return materialize(
        remapped.select("node", coalesce("name", "component").alias("component")).union(
            new_nodes
        )
    )


def _assign_tile(key_col: str, count_col: str, tile_rows: int) -> Column:
    return pmod(xxhash64(key_col), ceil(col(count_col) / tile_rows))


def _explode_tiles(count_col: str, tile_rows: int) -> Column:
    return explode(sequence(lit(0), ceil(col(count_col) / tile_rows) - 1))
