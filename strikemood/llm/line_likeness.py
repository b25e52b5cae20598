"""Line similarity checks: a fingerprint prefilter and exact edit distance verification."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bit_count,
    call_function,
    col,
    floor,
    greatest,
    least,
    length,
    shiftright,
    size,
    split,
    when,
)

# Number of 64-bit integers in a line's parity fingerprint.
PARITY_LANES = 4
# Above this many allowed edits, comparing word sets is cheaper than computing the edit distance.
_WIDE_BAND = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Thresholds for treating two lines as near-duplicates.

    The word-level edit distance must be at most ``1 - min_similarity`` times the longer line's word count.
    If ``max_bits`` is set, their 64-bit SimHashes, over distinct words weighted by length, must also be within
    that Hamming distance. A small radius is cheaper to search, but misses most edited copies.
    """

    max_bits: int | None = None
    min_similarity: float = 0.8


def allowed_edits(n_words: Column, similarity: LineSimilarity) -> Column:
    return floor(n_words * (1 - similarity.min_similarity) + 1e-9).cast("int")


def fingerprints_match(
    left: Column, right: Column, similarity: LineSimilarity
) -> Column:
    """Check whether two fingerprints are close enough for their lines to be near-duplicates."""
    if similarity.max_bits is not None:
        return (
            bit_count(left["simhash"].bitwiseXOR(right["simhash"]))
            <= similarity.max_bits
        )
    max_edits = allowed_edits(greatest(left["n_words"], right["n_words"]), similarity)
    # Each extra word in the longer line costs one edit but flips only one bit.
    length_diff = F.abs(left["n_words"] - right["n_words"])
    hamming_distance = sum(
        bit_count(left[f"lane{i}"].bitwiseXOR(right[f"lane{i}"]))
        for i in range(PARITY_LANES)
    )
    return (length_diff <= max_edits) & (
        hamming_distance + length_diff <= 2 * max_edits
    )


def verify_pairs(
    pairs: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the distinct ``left, right`` pairs that meet the edit similarity threshold."""
    pairs = pairs.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    pairs = pairs.filter(col("left") != col("right")).distinct()
    for side in ("left", "right"):
        pairs = pairs.join(
            lines.select(
                col("line_id").alias(side), col("spelling").alias(f"{side}_words")
            ),
            side,
        )
    return pairs.filter(
        is_near_duplicate(col("left_words"), col("right_words"), similarity)
    ).select("left", "right")


def is_near_duplicate(
    left: Column, right: Column, similarity: LineSimilarity
) -> Column:
    """Check exactly whether two encoded lines are within the allowed edit distance.

    A narrow Levenshtein band accepts most matches early, and a word set difference rejects most long non-matches.
    """
    max_edits = allowed_edits(greatest(length(left), length(right)), similarity)

    def is_within(n_edits: Column) -> Column:
        return call_function("levenshtein", left, right, n_edits) >= 0

    n_missing = size(array_except(split(left, ""), split(right, "")))
    can_prune = (max_edits > _WIDE_BAND) & (n_missing > max_edits)
    return (
        when(is_within(shiftright(max_edits, 2)), True)
        .when(can_prune, False)
        .otherwise(is_within(max_edits))
    )
