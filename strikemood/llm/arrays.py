"""Represent text batches as flat NumPy arrays of bytes, words and word shingles.

A ragged array is a flat array with row offsets: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
Words and shingles are represented by 64-bit hashes, so two distinct ones collide with probability 2**-64.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strikemood.llm.documents import text_or_empty
from strikemood.operators.sizing import repartition_small_input

# Approximate amount of text a task processes per batch. A single longer text is never split.
BATCH_BYTES = 2**20

# Lookup tables for word bytes: everything except ASCII whitespace, or ASCII alphanumerics plus all non-ASCII bytes.
NON_SPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Ragged(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each position in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    columns: tuple[Column | str, ...] | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to size-bounded Arrow batches. It must return a dict of the columns in ``schema``.

    Each batch contains ``text`` (non-null, with invalid UTF-8 replaced) and ``columns`` (``doc_id`` by default).
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _batch_slices(batch["text"], batch_bytes):
                yield pa.RecordBatch.from_pydict(
                    func(batch[batch_slice]), schema=arrow_schema
                )

    columns = (col("doc_id").cast("long"),) if columns is None else columns
    texts_df = docs.select(*columns, make_valid_utf8(text_or_empty()).alias("text"))
    return repartition_small_input(texts_df).mapInArrow(map_batches, schema)


def filter_texts(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Filter rows by a vectorized text predicate, keeping all columns. Texts are prepared as in ``map_texts``."""

    @arrow_udf("boolean")
    def apply_predicate(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(predicate(texts[batch_slice]))
                for batch_slice in _batch_slices(texts, BATCH_BYTES)
            ]
        )

    return repartition_small_input(docs).filter(
        apply_predicate(make_valid_utf8(text_or_empty()))
    )


def _batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    batch_ids = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // batch_bytes
    return starmap(
        slice,
        pairwise(
            [*np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist(), len(texts)]
        ),
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ragged_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and within-row index of every value in a ragged array with the given row sizes."""
    rows = np.repeat(np.arange(len(sizes)), sizes)
    return rows, np.arange(len(rows)) - sizes_to_offsets(sizes)[rows]


def from_arrow(list_array: pa.ChunkedArray) -> Ragged:
    return Ragged(
        pc.list_flatten(list_array).to_numpy(),
        sizes_to_offsets(pc.list_value_length(list_array).to_numpy()),
    )


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text as a ragged array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: bytes, dtype: type = np.bool_) -> np.ndarray:
    """Map each byte through a 256-entry lookup table."""
    return np.frombuffer(data.tobytes().translate(table), dtype)


def find_runs(texts: Ragged, byte_mask: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of maximal runs matching ``byte_mask``. Runs never cross text boundaries."""
    matches = translate(texts.values, byte_mask)
    prev_matches = np.insert(matches, 0, False)
    next_matches = np.append(matches, False)
    continues_run = prev_matches & next_matches
    continues_run[texts.offsets] = False
    return np.flatnonzero(next_matches ^ continues_run), np.flatnonzero(
        prev_matches ^ continues_run
    )


def code_point_spans(
    texts: Ragged, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch's byte spans to row indices and start and end code point offsets within each text."""
    rows = texts.row_of(starts)
    continuations = np.flatnonzero((texts.values & 0xC0) == 0x80)
    row_starts, starts, ends = (
        pos - np.searchsorted(continuations, pos)
        for pos in (texts.offsets[rows], starts, ends)
    )
    return rows, starts - row_starts, ends - row_starts


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack one to eight bytes from each start offset into the high bytes of a uint64."""
    uint64_view = np.ndarray(
        len(data), "<u8", np.concatenate((data, np.zeros(8, np.uint8))), strides=(1,)
    )
    return uint64_view[starts] << (64 - 8 * lengths).view(np.uint64)


def hash_runs(texts: Ragged, starts: np.ndarray, ends: np.ndarray) -> Ragged:
    """Hash the byte runs of each text, reading them in eight-byte chunks."""
    lengths = ends - starts
    run_idx, chunk_idx = ragged_indices((lengths + 7) // 8)
    pos = starts[run_idx] + 8 * chunk_idx
    chunk_hashes = mix64(
        leading_bytes(texts.values, pos, np.minimum(ends[run_idx] - pos, 8))
        + chunk_idx.view(np.uint64) * _GOLDEN_GAMMA
    )
    hashes = mix64(
        np.add.reduceat(chunk_hashes, np.flatnonzero(chunk_idx == 0))
        + lengths.view(np.uint64)
    )
    return Ragged(hashes.view(np.int64), np.searchsorted(starts, texts.offsets))


def word_hashes(texts: pa.Array, byte_mask: bytes) -> Ragged:
    """Return the word hashes of each text, in order."""
    data = text_bytes(texts)
    return hash_runs(data, *find_runs(data, byte_mask))


def shingle_hashes(words: Ragged, width: int) -> Ragged:
    """Return the hashes of each text's ``width``-word shingles, in order.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    A shingle's hash depends only on its words, not on ``width``.
    """
    shifts = (width - 1) * np.arange(len(words.offsets))
    padded = np.zeros(len(words.values) + shifts[-1] + width, np.uint64)
    padded[np.arange(len(words.values)) + np.repeat(shifts[:-1], words.sizes)] = (
        words.values.view(np.uint64)
    )
    rolling_hashes = padded[width - 1 : -1].copy()
    for step in reversed(range(width - 1)):
        rolling_hashes *= _GOLDEN_GAMMA
        rolling_hashes += padded[step : step - width]
    sizes = np.maximum(words.sizes - width + 1, words.sizes > 0)
    offsets = sizes_to_offsets(sizes)
    shingle_starts = np.arange(offsets[-1]) + np.repeat(
        (words.offsets + shifts - offsets)[:-1], sizes
    )
    return Ragged(mix64(rolling_hashes[shingle_starts]).view(np.int64), offsets)


def unique_per_row(rows: Ragged) -> Ragged:
    """Sort and deduplicate the values in each row."""
    sorted_rows = Ragged(rows.values.copy(), rows.offsets)
    for index in range(len(rows.offsets) - 1):
        sorted_rows.row(index).sort()
    is_first = np.ones(len(sorted_rows.values) + 1, np.bool_)
    is_first[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.offsets] = True
    return sorted_rows.where(is_first[:-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)
