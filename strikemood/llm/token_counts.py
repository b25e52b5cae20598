"""Count byte-level BPE tokens using vectorized, rank-ordered merges over ragged arrays."""

import json
import re
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from strikemood.llm.arrays import (
    Ragged,
    ragged_indices,
    map_texts,
    sizes_to_offsets,
    text_bytes,
    translate,
)

# Larger than usual, because BPE runs only once per distinct pre-token in a batch.
_BATCH_BYTES = 4 * 2**20
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
# Suffixes that form a single pre-token with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class Vocabulary(NamedTuple):
    """BPE merges and special tokens. Symbols 0 to 255 are bytes; the merge of rank ``r`` creates symbol ``256 + r``."""

    pairs: pd.Index
    special_tokens: tuple[str, ...]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or the number of merges if the pair has no merge rule."""
        indices = self.pairs.get_indexer(left.astype(np.int64) << 32 | right).astype(
            np.int32
        )
        return np.where(indices < 0, len(self.pairs), indices)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, matching the ``tokenizers`` library's counts for this file.

    No special tokens are added, and there is no truncation or padding. A special token in the text counts as one token.
    Null text is treated as empty and has no tokens. Null ids and duplicate rows are kept; other columns are ignored.
    Texts are processed in full regardless of length, and empty input gives an empty result.
    """
    vocabulary = load_vocabulary(tokenizer_file)
    class_cache: dict[str, int] = {}

    def compute_counts(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": _count_batch(batch["text"], vocabulary, class_cache),
        }

    return map_texts(
        docs,
        compute_counts,
        "doc_id long, n_bytes long, n_tokens long",
        batch_bytes=_BATCH_BYTES,
    )


def load_vocabulary(tokenizer_file: str) -> Vocabulary:
    """Load a ``tokenizers`` JSON file, raising ``ValueError`` unless it is a plain byte-level BPE tokenizer."""
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{tokenizer_file} is not a plain byte-level BPE tokenizer")

    # The file stores printable bytes as themselves and maps the rest to consecutive code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    symbols = {
        chr(256 + unprintable.index(byte) if byte in unprintable else byte): byte
        for byte in range(256)
    }
    pairs = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in symbols or right not in symbols or left + right in symbols:
            raise ValueError(
                f"the merge of {left!r} and {right!r} does not make a new symbol from earlier ones"
            )
        pairs.append(symbols[left] << 32 | symbols[right])
        symbols[left + right] = len(symbols)
    special_tokens = sorted(
        (token["content"] for token in added_tokens), key=len, reverse=True
    )
    return Vocabulary(pd.Index(pairs, dtype=np.int64), tuple(special_tokens))


def _count_batch(
    texts: pa.Array, vocabulary: Vocabulary, class_cache: dict[str, int]
) -> np.ndarray:
    n_segments = np.ones(len(texts), np.int64)
    if vocabulary.special_tokens:
        segments = pc.split_pattern_regex(
            texts, "|".join(map(re.escape, vocabulary.special_tokens))
        )
        texts = segments.flatten()
        n_segments = pc.list_value_length(segments).to_numpy()
    data = text_bytes(texts)
    bounds = _pre_token_bounds(data, class_cache)
    pre_tokens = _to_binary_array(data.values, bounds).dictionary_encode()
    counts = _count_bpe_tokens(text_bytes(pre_tokens.dictionary), vocabulary)[
        pre_tokens.indices.to_numpy()
    ]
    text_bounds = np.searchsorted(bounds, data.offsets[sizes_to_offsets(n_segments)])
    return np.diff(sizes_to_offsets(counts)[text_bounds]) + n_segments - 1


def _count_bpe_tokens(sequences: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Return the number of tokens in each byte sequence after applying all BPE merges.

    In each iteration, every active sequence merges all occurrences of its own lowest-ranked pair.
    """
    no_merge_rank = len(vocabulary.pairs)
    symbols = sequences.values.astype(np.int32)
    sizes = sequences.sizes
    counts = sizes.copy()
    active_rows = np.arange(len(sizes))
    is_last = np.zeros(len(symbols), np.bool_)
    is_last[sequences.offsets[1:] - 1] = True
    ranks = np.where(
        is_last, no_merge_rank, vocabulary.ranks(symbols, np.roll(symbols, -1))
    )
    while len(active_rows):
        offsets = sizes_to_offsets(sizes)
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        target_ranks = np.repeat(min_ranks, sizes)
        keep_mask = target_ranks < no_merge_rank
        merged = _leftmost_disjoint(np.flatnonzero(keep_mask & (ranks == target_ranks)))
        symbols[merged], is_last[merged], keep_mask[merged + 1] = (
            256 + ranks[merged],
            is_last[merged + 1],
            False,
        )
        ranks[merged] = -1
        counts[active_rows] = sizes = sizes - np.diff(np.searchsorted(merged, offsets))
        symbols = symbols[keep_mask]
        ranks = ranks[keep_mask]
        is_last = is_last[keep_mask]
        sizes = sizes[min_ranks < no_merge_rank]
        active_rows = active_rows[min_ranks < no_merge_rank]

        # Only the pairs on either side of a merged symbol need their ranks recomputed.
        merged = np.flatnonzero(ranks < 0)
        ranks[merged] = no_merge_rank
        changed = np.concatenate((merged - 1, merged))
        changed = changed[~is_last[changed]]
        ranks[changed] = vocabulary.ranks(symbols[changed], symbols[changed + 1])
    return counts


def _leftmost_disjoint(positions: np.ndarray) -> np.ndarray:
    """Select non-overlapping pairs by keeping every other position in each consecutive run, as in ``aaaa``."""
    index = np.arange(len(positions))
    run_start = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, index, 0)
    )
    return positions[(index - run_start) & 1 == 0]


def _pre_token_bounds(texts: Ragged, class_cache: dict[str, int]) -> np.ndarray:
    """Return the starting byte offset of each pre-token, followed by the end offset of the last one.

    A pre-token is a contraction, or a run of letters, numbers or other symbols with an optional leading space.
    The last character of a whitespace run is split off and pre-tokenized with the text that follows.
    """
    data = texts.values
    classes = _byte_classes(data, class_cache)
    is_text_bound = np.zeros(len(data) + 3, np.bool_)
    is_text_bound[texts.offsets] = True
    is_bound = is_text_bound.copy()
    is_bound[1 : len(data)] |= classes[1:] != classes[:-1]

    after_space = (
        np.flatnonzero(
            is_bound[1 : len(data)]
            & ~is_text_bound[1 : len(data)]
            & (classes[:-1] == _SPACE)
        )
        + 1
    )
    last_space = after_space - 1
    is_bound[after_space[data[last_space] == ord(" ")]] = False
    while (is_continuation := (data[last_space] & 0xC0) == 0x80).any():
        last_space -= is_continuation
    is_bound[last_space] = True

    apostrophes = np.flatnonzero(is_bound[: len(data)] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, start=1):
            matches = matches[~is_text_bound[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_bound[matches + 1], is_bound[matches + 1 + len(suffix)] = False, True
    return np.flatnonzero(is_bound)


def _byte_classes(data: np.ndarray, class_cache: dict[str, int]) -> np.ndarray:
    """Label each byte with the class of the UTF-8 character it belongs to."""
    ascii_classes = bytes(
        _character_class(chr(byte), class_cache) for byte in range(128)
    )
    classes = translate(data, ascii_classes.ljust(256), np.uint8).copy()
    non_ascii = np.flatnonzero(data > 127)
    bounds = np.append(np.flatnonzero(data[non_ascii] >= 0xC0), len(non_ascii))
    chars = _to_binary_array(data[non_ascii], bounds).dictionary_encode()
    class_lookup = np.array(
        [
            _character_class(char.decode(), class_cache)
            for char in chars.dictionary.to_pylist()
        ]
    )
    classes[non_ascii] = class_lookup[chars.indices.to_numpy()][
        ragged_indices(np.diff(bounds))[0]
    ]
    return classes


def _character_class(char: str, class_cache: dict[str, int]) -> int:
    """Classify a character by probing ``tokenizers``, whose Unicode version may differ from Python's."""
    if char not in class_cache:
        split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        class_cache[char] = next(
            (
                class_id
                for class_id in probes
                if len(split(probes[class_id] + char)) == 1
            ),
            _SPACE,
        )
    return class_cache[char]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
