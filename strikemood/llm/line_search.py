"""Near-duplicate line search using NumPy on the executors. Finds the same groups as ``line_dedup.native_search``.

Lines are bucketed by their rarest bigrams. Buckets are hash-partitioned into cells, and each batch's entries for
a cell are shuffled as one packed binary value. Only the few candidate entries are unpacked back into rows.

Each line is first verified against one candidate per bucket, and ``line_bridges`` finds the remaining edges.
Unrelated lines share a bigram far more often than a trigram, so this search is only suitable for small corpora.
"""

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from strikemood.llm import arrays, line_arrays, line_bridges
from strikemood.llm.components import connected_components
from strikemood.llm.documents import row_key
from strikemood.llm.line_arrays import BATCH_LINES, ENTRY_DTYPE, MAX_LEVEL, N_CODES
from strikemood.llm.line_likeness import PARITY_LANES, LineSimilarity, verify_pairs
from strikemood.operators.sizing import join_lookup
from strikemood.session import Materializer, default_settings

# Target entries per cell. Skewed cells, estimated at several times the target, are split into tiles of this size.
CELL_ENTRIES = 2**17
_SKEWED_TILES = 4
# Sample one in this many lines to detect skewed cells.
_CENSUS = 64
# Approximate number of lines sampled for word frequencies. The frequencies affect performance, never the result.
_FREQUENCY_SAMPLE_LINES = 100_000
# Search cells in a few parts, one per this many cells, so only one part's shuffle data is on disk at a time.
_CELLS_PER_PART = 64
_MAX_PARTS = 4
# The first pass compares each entry with up to this many lines of its bucket. Larger buckets are rescanned in tiles.
INITIAL_SEARCH_WINDOW = 4096
# Target rows per tile when splitting a group's lines or a bucket's groups.
TILE_ROWS = 1024
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_LANE_COLUMNS = [f"lane{i}" for i in range(PARITY_LANES)]
_OCCURRENCE_SCHEMA = (
    "key struct<doc_id long, text_hash long>, line_no int, digest long, spelling string, n_words int, "
    + ", ".join(f"{lane} long" for lane in _LANE_COLUMNS)
)


def packed_search(
    docs: DataFrame, similarity: LineSimilarity, store: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines and their near-duplicate groups, for ``dedupe_lines``.

    The search has no false negatives. Raises ``ValueError`` if a SimHash radius is set.
    """
    if similarity.max_bits is not None:
        raise ValueError("only the native search knows a SimHash radius")
    with default_settings(docs.sparkSession, _SMALL_BATCH_CONF):
        lines = store(_distinct_lines(docs))
        candidate_entries = _find_candidate_entries(lines, similarity, store)
    candidate_lines = join_lookup(
        lines,
        store(candidate_entries.select("line_id").distinct()),
        ["line_id"],
        "left_semi",
        salt_by=None,
    )
    candidate_lines = store(
        candidate_lines.select(
            "line_id",
            "spelling",
            struct("n_words", *_LANE_COLUMNS).alias("fingerprint"),
        )
    )
    initial_pairs = (
        candidate_entries.select("line_id", "partner").dropna().toDF("left", "right")
    )
    groups = connected_components(
        verify_pairs(initial_pairs, candidate_lines, similarity)
    )
    merge_candidates = line_bridges.find_merge_candidates(
        candidate_entries, candidate_lines, groups, store
    )
    pairs = line_bridges.find_candidate_pairs(
        _find_candidate_groups(merge_candidates, similarity, store),
        merge_candidates,
        similarity,
        TILE_ROWS,
    )
    group_edges = line_bridges.find_group_edges(pairs, similarity, store)
    return lines, (
        groups
        if group_edges.isEmpty()
        else line_bridges.merge_groups(groups, group_edges)
    )


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return ``line_id, spelling, n_words``, parity lanes, ``first`` and ``n_copies`` per distinct word sequence."""

    def extract_lines(batch: pa.RecordBatch) -> dict:
        rows, line_numbers, words = line_arrays.tokenize_lines(batch["text"])
        return {
            "key": batch["key"].take(rows),
            "line_no": line_numbers,
            "digest": line_arrays.hash_lines(words),
            "spelling": line_arrays.encode_lines(words),
            "n_words": words.sizes,
            **dict(zip(_LANE_COLUMNS, line_arrays.parity_fingerprints(words).T)),
        }

    lines = arrays.map_texts(
        docs, extract_lines, _OCCURRENCE_SCHEMA, (row_key().alias("key"),)
    )
    deduplicated = lines.groupBy("digest", "spelling", "n_words", *_LANE_COLUMNS).agg(
        F.min(struct("key.doc_id", "key.text_hash", "line_no")).alias("first"),
        count("*").alias("n_copies"),
    )
    return deduplicated.select(
        monotonically_increasing_id().alias("line_id"), "*"
    ).drop("digest")


def _log_code_frequencies(sample: DataFrame) -> np.ndarray:
    """Return each word code's log frequency in the sample, plus a final entry for line boundaries (1 MB in total)."""

    def count_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, counts = np.unique(
                line_arrays.decode_word_codes(batch["spelling"]).values,
                return_counts=True,
            )
            yield pa.record_batch({"code": codes, "count": counts})

    totals = (
        sample.select("spelling")
        .mapInArrow(count_codes, "code long, count long")
        .groupBy("code")
        .sum("count")
    )
    codes, counts = (column.to_numpy() for column in totals.toArrow().columns)
    log_freqs = np.zeros(N_CODES + 1, np.uint8)
    log_freqs[codes], log_freqs[-1] = np.ceil(4 * np.log2(counts + 1)), MAX_LEVEL
    return log_freqs


def _find_candidate_entries(
    lines: DataFrame, similarity: LineSimilarity, store: Materializer
) -> DataFrame:
    """Return ``line_id, bucket, partner`` for entries that may have a near-duplicate.

    Includes entries with a fingerprint match (``partner``) and all entries not compared with their entire bucket.
    """
    n_lines, n_words = lines.agg(count("*"), zeroifnull(F.sum("n_words"))).first()
    n_cells = (
        int(n_lines + 2 * (1 - similarity.min_similarity) * n_words) // CELL_ENTRIES + 1
    )
    n_parts = min(n_cells // _CELLS_PER_PART + 1, _MAX_PARTS)
    search_window = INITIAL_SEARCH_WINDOW
    log_freqs = _log_code_frequencies(
        lines.sample(min(_FREQUENCY_SAMPLE_LINES / max(n_lines, 1), 1.0), seed=0)
    )
    pack_entries = _make_entry_packer(lines, log_freqs, n_cells, similarity)

    sample_by_cell = pack_entries(
        lines.filter(pmod(xxhash64("line_id"), lit(_CENSUS)) == 0), 0, 1
    ).groupBy("cell")
    tile_counts = sample_by_cell.agg(
        ceil(
            F.sum(length("entries")) / ENTRY_DTYPE.itemsize * _CENSUS / CELL_ENTRIES
        ).alias("n_tiles")
    )
    skewed_cells = store(tile_counts.filter(col("n_tiles") >= _SKEWED_TILES))

    def search_tile(tile: pa.Table) -> pa.Table:
        entries = arrays.text_bytes(tile["entries"].combine_chunks()).values.view(
            ENTRY_DTYPE
        )
        candidates, bucket_sizes = line_arrays.find_first_candidates(
            entries, similarity, search_window
        )
        selected = np.flatnonzero(
            (candidates >= 0)
            | (bucket_sizes > search_window)
            | (tile["n_tiles"][0].as_py() > 1)
        )
        return pa.table(
            {
                "line_id": entries["line_id"][selected],
                "bucket": entries["bucket"][selected].astype(np.int64)
                | tile["cell"][0].as_py() << 32,
                "partner": pa.array(
                    entries["line_id"][candidates[selected]],
                    mask=candidates[selected] < 0,
                ),
            }
        )

    def search_part(part: int) -> DataFrame:
        packed = join_lookup(
            pack_entries(lines, part, n_parts), skewed_cells, ["cell"], "left"
        ).fillna(1, "n_tiles")
        tiles = packed.withColumn(
            "tile", pmod(xxhash64("entries"), col("n_tiles"))
        ).groupBy("cell", "tile")
        return store(
            tiles.applyInArrow(search_tile, "line_id long, bucket long, partner long")
        )

    return reduce(DataFrame.union, map(search_part, range(n_parts)))


def _make_entry_packer(
    lines: DataFrame, log_freqs: np.ndarray, n_cells: int, similarity: LineSimilarity
) -> Callable[[DataFrame, int, int], DataFrame]:
    """Return a function that packs lines into ``cell, entries`` rows for the cells in a given part."""
    broadcast_freqs = lines.sparkSession.sparkContext.broadcast(log_freqs)

    def pack_batch(batch: pa.RecordBatch, part: int, n_parts: int) -> pa.RecordBatch:
        rows, hashes = line_arrays.rarest_bigrams(
            line_arrays.decode_word_codes(batch["spelling"]),
            broadcast_freqs.value,
            similarity,
        )
        cells = (hashes >> 32).view(np.int64) % n_cells
        part_indices = np.flatnonzero(cells % n_parts == part)
        part_indices = part_indices[np.argsort(cells[part_indices])]
        line_entries = np.zeros(batch.num_rows, ENTRY_DTYPE)
        line_entries["line_id"], line_entries["n_words"] = (
            batch["line_id"].to_numpy(),
            batch["n_words"].to_numpy(),
        )
        line_entries["rank"] = 255 - np.ceil(4 * np.log2(batch["n_copies"].to_numpy()))
        line_entries["lanes"] = np.column_stack(
            [batch[lane].to_numpy() for lane in _LANE_COLUMNS]
        ).view(np.uint64)
        entries = line_entries.take(rows[part_indices])
        entries["bucket"] = hashes[part_indices].astype(np.uint32)
        unique_cells, starts = np.unique(cells[part_indices], return_index=True)
        packed = [
            entries[start:stop].tobytes()
            for start, stop in pairwise([*starts.tolist(), len(part_indices)])
        ]
        return pa.record_batch(
            {"cell": unique_cells, "entries": pa.array(packed, pa.binary())}
        )

    def pack_entries(df: DataFrame, part: int, n_parts: int) -> DataFrame:
        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, BATCH_LINES):
                    yield pack_batch(batch.slice(start, BATCH_LINES), part, n_parts)

        return df.drop("first").mapInArrow(pack_batches, "cell long, entries binary")

    return pack_entries


def _find_candidate_groups(
    candidates: line_bridges.MergeCandidates,
    similarity: LineSimilarity,
    store: Materializer,
) -> DataFrame:
    return line_bridges.find_candidate_groups(candidates, similarity, store, TILE_ROWS)
