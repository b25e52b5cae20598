"""Benchmark contamination detection using size-partitioned MinHash containment search.

An item's sketch holds its smallest shingle hashes, and a document's sketch holds all its hashes up to a cutoff.
Short items need a high cutoff and long items a low one, so items are partitioned by size with one cutoff per
partition (following Zhu, Nargesian, Pu and Miller, 2016). An item's sketch has one more hash than a matching
document may be missing, so their sketches always intersect and the search has no false negatives.
"""

from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    regexp_count,
    size,
    split,
    struct,
    xxhash64,
)

from strikemood.llm import arrays
from strikemood.llm.arrays import Ragged
from strikemood.llm.documents import row_key
from strikemood.operators.sizing import join_lookup
from strikemood.session import materialize

# Items are sent to the executors in blocks of about this many shingles. Each block requires one corpus scan.
BLOCK_SHINGLES = 4_000_000
# A line with this many words is enough to identify its item (Brown et al., 2020).
MIN_LINE_WORDS = 13
_LEAKS_SCHEMA = "key struct<doc_id: long, text_hash: long>, item_id long, n_shared long, containment double"


class _IndexPartition(NamedTuple):
    """Inverted index from sketch hash to items, for items with the same shingle width and similar size."""

    width: int
    cutoff: int
    hashes: pd.Index
    items: Ragged


def find_contamination(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return ``doc_id, item_id, n_shared, containment, key`` for each document and each benchmark item it contains.

    ``items`` has the columns ``item_id, text``. A text contains an item if it has at least a ``threshold`` fraction
    of the item's distinct ``width``-word shingles, ignoring case and ASCII punctuation. Items shorter than ``width``
    words must appear in full. ``key`` is the ``row_key`` for joining back to ``docs``. The corpus is never shuffled.

    Texts and items that are null or have no words never match. Null ids pass through, and duplicate rows
    or items are reported once per occurrence. Extra columns are ignored.
    Texts are never truncated, and empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the threshold above 0 and at most 1"
        )

    def shingle_batch(batch: pa.RecordBatch) -> dict:
        words = _words(batch["text"])
        shingles = arrays.unique_per_row(arrays.shingle_hashes(words, width)).to_arrow()
        return {
            "item_id": batch["item_id"],
            "width": np.minimum(words.sizes, width),
            "shingles": shingles,
        }

    def search_block(block: pa.Table) -> DataFrame:
        item_ids = block["item_id"].combine_chunks()
        shingles = arrays.from_arrow(block["shingles"])
        partitions = _build_index_partitions(
            shingles, block["width"].to_numpy(), threshold
        )

        def search_batch(batch: pa.RecordBatch) -> dict:
            rows, item_indices, n_shared = _search_index(
                _words(batch["text"]), shingles, partitions
            )
            is_match = n_shared >= _min_overlap(shingles.sizes[item_indices], threshold)
            rows = rows[is_match]
            item_indices = item_indices[is_match]
            n_shared = n_shared[is_match]
            return {
                "key": batch["key"].take(rows),
                "item_id": item_ids.take(item_indices),
                "n_shared": n_shared,
                "containment": n_shared / shingles.sizes[item_indices],
            }

        return materialize(
            arrays.map_texts(
                docs, search_batch, _LEAKS_SCHEMA, (row_key().alias("key"),)
            )
        )

    item_sets = arrays.map_texts(
        items,
        shingle_batch,
        "item_id long, width long, shingles array<long>",
        ("item_id",),
    )
    item_sets = materialize(item_sets.filter(col("width") > 0))
    n_blocks = ceil(
        (item_sets.agg(F.sum(size("shingles"))).first()[0] or 1) / BLOCK_SHINGLES
    )
    block_id = pmod(xxhash64("item_id", "shingles"), lit(n_blocks))
    matches = reduce(
        DataFrame.union,
        (
            search_block(item_sets.filter(block_id == i).toArrow())
            for i in range(n_blocks)
        ),
    )
    return matches.select("key.doc_id", "item_id", "n_shared", "containment", "key")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    contaminated_keys = materialize(
        find_contamination(docs, items, width, threshold).select("key").distinct()
    )
    keyed_docs = docs.select(struct("*").alias("doc"), row_key().alias("key"))
    return join_lookup(
        keyed_docs, contaminated_keys, ["key"], "left_anti", salt_by=None
    ).select("doc.*")


def with_dominant_lines(items: DataFrame) -> DataFrame:
    """Add a row, with the same ``item_id``, for each long line that has most but not all of an item's words.

    Line deduplication can remove an item's instruction from a text but leave its question. The added row still matches.
    """
    lines = items.select("item_id", "text", explode(split("text", "\n")).alias("line"))
    line_words, item_words = (
        regexp_count(name, lit(r"\S+")) for name in ("line", "text")
    )
    dominant_lines = lines.filter(
        (line_words >= MIN_LINE_WORDS)
        & (2 * line_words > item_words)
        & (line_words < item_words)
    )
    return items.select("item_id", "text").union(
        dominant_lines.select("item_id", "line")
    )


def _words(texts: pa.Array) -> Ragged:
    return arrays.word_hashes(pc.utf8_lower(texts), arrays.ALPHANUMERIC_MASK)


def _min_overlap(sizes: np.ndarray, threshold: float) -> np.ndarray:
    return np.maximum(np.ceil(sizes * threshold - 1e-9), 1).astype(np.int64)


def _build_index_partitions(
    shingles: Ragged, widths: np.ndarray, threshold: float
) -> list[_IndexPartition]:
    item_indices, positions = arrays.ragged_indices(
        shingles.sizes - _min_overlap(shingles.sizes, threshold) + 1
    )
    sketches = pd.DataFrame(
        {
            "item": item_indices,
            "hash": shingles.values[shingles.offsets[item_indices] + positions],
            "width": widths[item_indices],
            "size_class": np.log2(shingles.sizes[item_indices]).astype(np.int64),
        }
    )
    partitions = []
    for (width, _), group in sketches.sort_values("hash").groupby(
        ["width", "size_class"]
    ):
        hashes, n_items = np.unique(group["hash"], return_counts=True)
        postings = Ragged(group["item"].to_numpy(), arrays.sizes_to_offsets(n_items))
        partitions.append(
            _IndexPartition(int(width), hashes[-1], pd.Index(hashes), postings)
        )
    return partitions


def _search_index(
    words: Ragged, items: Ragged, partitions: list[_IndexPartition]
) -> np.ndarray:
    """Return text indices, item indices and exact shared shingle counts for pairs whose sketches intersect."""
    results = []
    for width in {partition.width for partition in partitions}:
        shingles = arrays.shingle_hashes(words, width)
        pairs = [
            _find_candidate_pairs(shingles, partition)
            for partition in partitions
            if partition.width == width
        ]
        rows, candidates = np.unique(np.concatenate(pairs, axis=1), axis=1)
        rows, row_starts = np.unique(rows, return_index=True)
        for row, item_indices in zip(rows, np.split(candidates, row_starts[1:])):
            candidate_indices, positions = arrays.ragged_indices(
                items.offsets[item_indices + 1] - items.offsets[item_indices]
            )
            is_shared = np.isin(
                items.values[
                    items.offsets[item_indices][candidate_indices] + positions
                ],
                shingles.row(row),
            )
            results.append(
                [
                    np.full(len(item_indices), row),
                    item_indices,
                    np.bincount(
                        candidate_indices[is_shared], minlength=len(item_indices)
                    ),
                ]
            )
    return np.concatenate([np.empty((3, 0), np.int64), *results], axis=1)


def _find_candidate_pairs(shingles: Ragged, partition: _IndexPartition) -> np.ndarray:
    sketches = shingles.where(shingles.values <= partition.cutoff)
    hash_indices = partition.hashes.get_indexer(sketches.values)
    hits = np.flatnonzero(hash_indices >= 0)
    rows, hash_indices = np.unique([sketches.row_of(hits), hash_indices[hits]], axis=1)
    starts = partition.items.offsets[hash_indices]
    hit_indices, positions = arrays.ragged_indices(
        partition.items.offsets[hash_indices + 1] - starts
    )
    return np.array(
        [rows[hit_indices], partition.items.values[starts[hit_indices] + positions]]
    )
