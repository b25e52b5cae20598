"""NumPy routines to tokenize, fingerprint and bucket batches of lines, and find near-duplicate candidates.

A word's code is 20 bits of its hash. An encoded line (the ``spelling`` column) has one character per code, so that
Spark's built-in Levenshtein function computes word-level edit distance.
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikemood.llm import arrays
from strikemood.llm.arrays import Ragged
from strikemood.llm.line_dedup import MAX_DIGIT_SHARE
from strikemood.llm.line_likeness import PARITY_LANES, LineSimilarity

N_CODES = 2**20
# A line's batch index, a bigram's frequency score and its two word codes are packed into one 63-bit sort key.
BATCH_LINES = 2**12
_LEVEL_BITS = 9
_CODE_BITS = 21
MAX_LEVEL = 2 ** (_LEVEL_BITS - 1) - 1
# Encoded lines use code points from this value upward, which all take four bytes in UTF-8.
_BASE_CODE_POINT = 0x10000
# Approximate number of fingerprint pairs compared per batch.
_BATCH_PAIRS = 2**16

# One entry per (line, bucket). Lines with more exact duplicates have a lower ``rank``.
ENTRY_DTYPE = np.dtype(
    [
        ("bucket", "<u4"),
        ("rank", "u1"),
        ("n_words", "<i4"),
        ("line_id", "<i8"),
        ("lanes", "<u8", PARITY_LANES),
    ]
)


def tokenize_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Ragged]:
    """Return the text index, line number and normalised word hashes of each line that contains words."""
    split_texts = pc.split_pattern(texts, "\n")
    rows, line_numbers = arrays.ragged_indices(
        pc.list_value_length(split_texts).to_numpy()
    )
    data = np.frombuffer(
        bytearray().join(f"{text.lower()}\n".encode() for text in texts.to_pylist()),
        np.uint8,
    )
    lines = Ragged(data, np.append(0, np.flatnonzero(data == ord("\n")) + 1))

    digit_offsets = np.flatnonzero((data >= ord("0")) & (data <= ord("9")))
    digit_lines = lines.row_of(digit_offsets)
    n_chars = pc.utf8_length(split_texts.flatten()).to_numpy()
    data[
        digit_offsets[
            np.bincount(digit_lines)[digit_lines]
            <= n_chars[digit_lines] * MAX_DIGIT_SHARE
        ]
    ] = ord("0")

    non_ascii = np.flatnonzero(data > 127)
    code_points, inverse = np.unique(_code_points(data[non_ascii]), return_inverse=True)
    is_separator = np.array(
        [unicodedata.category(chr(point))[0] not in "LMN" for point in code_points],
        np.bool_,
    )
    data[non_ascii[is_separator[inverse][np.cumsum(data[non_ascii] >= 0xC0) - 1]]] = (
        ord(" ")
    )

    words = arrays.hash_runs(lines, *arrays.find_runs(lines, arrays.ALPHANUMERIC_MASK))
    has_words = words.sizes > 0
    return (
        rows[has_words],
        line_numbers[has_words],
        Ragged(words.values, arrays.sizes_to_offsets(words.sizes[has_words])),
    )


def hash_lines(words: Ragged) -> np.ndarray:
    """Return a 64-bit hash of each line's sequence of word hashes."""
    positional_hashes = arrays.mix64(
        (words.values + arrays.ragged_indices(words.sizes)[1]).view(np.uint64)
    )
    return np.add.reduceat(positional_hashes, words.offsets[:-1]).view(np.int64)


def encode_lines(words: Ragged) -> pa.Array:
    """Encode each line's word hashes as a string with one character per word."""
    text = (
        ((words.values & (N_CODES - 1)) + _BASE_CODE_POINT)
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    buffers = [None, pa.py_buffer(4 * words.offsets), pa.py_buffer(text.encode())]
    return pa.Array.from_buffers(pa.large_string(), len(words.sizes), buffers).cast(
        pa.string()
    )


def decode_word_codes(encoded_lines: pa.Array) -> Ragged:
    """Return the word codes of each encoded line."""
    data = arrays.text_bytes(encoded_lines)
    return Ragged(
        _code_points(data.values).astype(np.int64) - _BASE_CODE_POINT, data.offsets // 4
    )


def parity_fingerprints(words: Ragged, n_lanes: int = PARITY_LANES) -> np.ndarray:
    """Return a row of 64-bit lanes per line. Each word flips one bit, so an edit changes at most two bits."""
    n_bits, n_lines = 64 * n_lanes, len(words.sizes)
    bits = np.repeat(np.arange(n_lines) * n_bits, words.sizes) + (
        words.values & (n_bits - 1)
    )
    flips = np.bincount(bits, minlength=n_lines * n_bits).astype(np.uint8)
    return np.packbits(flips & 1).view(np.int64).reshape(n_lines, n_lanes)


def rarest_bigrams(
    codes: Ragged, log_freqs: np.ndarray, similarity: LineSimilarity
) -> tuple[np.ndarray, np.ndarray]:
    """Return line indices and hashes of each line's rarest bigrams, for prefix filtering.

    An edit changes at most two bigrams, so keeping ``2 * max_edits + 1`` ensures that near-duplicates share one.
    ``log_freqs`` holds the log frequency of each code, followed by that of the line boundary marker. If
    ``min_similarity`` is below 0.5, all lines go into a single bucket.
    """
    sizes, n_lines = codes.sizes, len(codes.sizes)
    if similarity.min_similarity < 0.5:
        return np.arange(n_lines), np.zeros(n_lines, np.uint64)
    left, right = (
        np.insert(codes.values, bounds, N_CODES)
        for bounds in (codes.offsets[:-1], codes.offsets[1:])
    )
    rows, positions = arrays.ragged_indices(sizes + 1)
    frequency_keys = (rows << _LEVEL_BITS) + log_freqs[left] + log_freqs[right]
    sorted_keys = np.sort((frequency_keys << _CODE_BITS | left) << _CODE_BITS | right)
    prefix_keys = sorted_keys[
        positions <= np.repeat(_allowed_edits(2 * sizes, similarity), sizes + 1)
    ]
    rows, bigrams = np.divmod(
        prefix_keys[np.diff(prefix_keys, prepend=-1) > 0],
        2 ** (_LEVEL_BITS + 2 * _CODE_BITS),
    )
    return rows, arrays.mix64(bigrams.view(np.uint64))


def find_first_candidates(
    entries: np.ndarray, similarity: LineSimilarity, search_window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each entry's first fingerprint match in its bucket (or -1), and the bucket size.

    Self-matches are excluded. The most duplicated lines come first, since edited copies are closer to their original
    than to each other. A bucket's first ``search_window`` lines are scanned in growing strides, so entries with
    many near-duplicates exit early.
    """
    order = np.argsort(
        entries["bucket"].astype(np.uint64) << 32 | _tie_break_key(entries)
    )
    buckets, n_words, lanes = (
        entries[name].take(order, axis=0) for name in ("bucket", "n_words", "lanes")
    )
    max_edits = _allowed_edits(n_words, similarity)
    xor_folded = np.bitwise_xor.reduce(lanes, axis=1)
    bounds = np.flatnonzero(np.diff(buckets.astype(np.int64), prepend=-1, append=-1))
    starts, sizes = (
        np.repeat(values, np.diff(bounds)) for values in (bounds[:-1], np.diff(bounds))
    )
    candidates, pending, n_scanned = (
        np.full(len(order), -1),
        np.flatnonzero(sizes > 1),
        0,
    )

    def scan_next_stride(probes: np.ndarray, stride: int) -> None:
        counts = np.minimum(sizes[probes] - n_scanned, stride)
        left = np.repeat(probes, counts)
        right = np.arange(len(left)) + np.repeat(
            starts[probes] + n_scanned - arrays.sizes_to_offsets(counts)[:-1], counts
        )
        # Each extra word in the longer line costs one edit but flips only one bit.
        pair_max_edits = np.maximum(max_edits[left], max_edits[right])
        length_diff = np.abs(n_words[left] - n_words[right])
        max_hamming = 2 * pair_max_edits - length_diff
        # XOR-folding the lanes gives a lower bound on the Hamming distance, which prunes most pairs.
        prefiltered = np.flatnonzero(
            (np.bitwise_count(xor_folded[left] ^ xor_folded[right]) <= max_hamming)
            & (length_diff <= pair_max_edits)
        )
        left = left[prefiltered]
        right = right[prefiltered]
        is_match = (
            np.bitwise_count(lanes[left] ^ lanes[right]).sum(axis=1)
            <= max_hamming[prefiltered]
        ) & (left != right)
        matched, first_indices = np.unique(left[is_match], return_index=True)
        candidates[matched] = order[right[is_match][first_indices]]

    while len(pending) and n_scanned < search_window:
        stride = min(3 * n_scanned + 4, search_window - n_scanned)
        for probes in np.array_split(
            pending, -(-len(pending) * stride // _BATCH_PAIRS)
        ):
            scan_next_stride(probes, stride)
        n_scanned += stride
        pending = pending[(candidates[pending] < 0) & (sizes[pending] > n_scanned)]
    inverse_order = np.empty_like(order)
    inverse_order[order] = np.arange(len(order))
    return candidates[inverse_order], sizes[inverse_order]


def _tie_break_key(entries: np.ndarray) -> np.ndarray:
    """Pack the rank and a line ID hash into a sort key, so lines have the same order in every bucket they share."""
    return (
        entries["rank"].astype(np.uint64) << 24
        | arrays.mix64(entries["line_id"].astype(np.uint64)) >> 40
    )


def _allowed_edits(n_words: np.ndarray, similarity: LineSimilarity) -> np.ndarray:
    return (n_words * (1 - similarity.min_similarity) + 1e-9).astype(np.int32)


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
