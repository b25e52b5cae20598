"""Encode text with a byte-level BPE (A) and a SentencePiece BPE (B) so that both decode to the same bytes.

Both tokenizers start a new token at any space that follows a non-whitespace character. Texts are split into words at
these split points, and each distinct word in a batch is encoded once. Split points also allow chunks of a long text
to be encoded independently.
"""

import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strikemood.llm.arrays import Ragged, sizes_to_offsets, text_bytes

# Number of words concatenated per tokenizer call, since call overhead exceeds the cost of encoding a word.
_WORDS_PER_CALL = 64
# SentencePiece represents a space with this character.
_SPACE_MARKER = "\u2581"
# Characters either tokenizer may merge with a following space. U+180E was whitespace in earlier Unicode versions.
_WHITE_SPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
    "\u180e",
    _SPACE_MARKER,
]


@dataclass(frozen=True)
class TokenizerPair:
    """The contents of both vocabulary files, held in memory so that executors don't need local copies."""

    byte_bpe: str = field(repr=False)
    piece_bpe: bytes = field(repr=False)

    @classmethod
    def load(cls, byte_bpe_file: str, piece_bpe_file: str) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model, validating that tokens can't span split points."""
        pair = cls(
            Path(byte_bpe_file).read_text(encoding="utf-8"),
            Path(piece_bpe_file).read_bytes(),
        )
        config = json.loads(pair.byte_bpe)
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{byte_bpe_file} is not a plain byte-level tokenizer")
        if any(b" " in piece.lstrip(b" ") for piece in encoder(pair).b_bytes):
            raise ValueError(f"{piece_bpe_file} has pieces that span several words")
        return pair


class PairEncoder:
    """Wrapper around both tokenizers, with token bytes and byte lengths indexed by token id."""

    def __init__(self, pair: TokenizerPair):
        self._a = Tokenizer.from_str(pair.byte_bpe)
        self._a.encode_special_tokens = True
        self._a.no_truncation()
        self._a.no_padding()
        self._b = SentencePieceProcessor(model_proto=pair.piece_bpe)
        self.a_bytes, self.b_bytes = _byte_bpe_token_bytes(
            self._a
        ), _sentencepiece_token_bytes(self._b)
        self.a_lengths, self.b_lengths = (
            np.array(list(map(len, vocab))) for vocab in (self.a_bytes, self.b_bytes)
        )

    def encode(self, chunks: pa.Array) -> tuple[Ragged, Ragged]:
        """Return the A and B token ids for each text chunk.

        Each chunk must start with a space and end at a split point or at the end of its text.
        A word that fails to round-trip through either tokenizer is omitted from both outputs.
        """
        data = text_bytes(chunks)
        is_bound = np.zeros(len(data.values) + 1, np.bool_)
        is_bound[find_split_points(data.values)] = is_bound[data.offsets] = True
        bounds = np.flatnonzero(is_bound)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data.values)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        ).dictionary_encode()

        def gather_token_ids(ids_by_word: Ragged) -> Ragged:
            tokens = ids_by_word.to_arrow().take(words.indices)
            return Ragged(
                tokens.values.to_numpy(),
                tokens.offsets.to_numpy()[np.searchsorted(bounds, data.offsets)],
            )

        a_ids, b_ids = self._encode_words(text_bytes(words.dictionary))
        return gather_token_ids(a_ids), gather_token_ids(b_ids)

    def _encode_words(self, words: Ragged) -> Iterator[Ragged]:
        """Yield the per-word token ids for A, then for B. Words separated by a split point are encoded in batches."""
        is_bound = np.ones(len(words.values) + 1, np.bool_)
        is_bound[find_split_points(words.values)] = False
        is_bound[words.offsets[::_WORDS_PER_CALL]] = True
        pending = list(pairwise(np.flatnonzero(is_bound[words.offsets]).tolist()))[::-1]
        sizes = words.sizes
        a_ids = array("i")
        b_ids = array("i")
        while pending:
            start, stop = pending.pop()
            if encoded := self._faithful_ids(
                words.values[words.offsets[start] : words.offsets[stop]].tobytes()
            ):
                a_ids.fromlist(encoded[0])
                b_ids.fromlist(encoded[1])
            elif stop - start > 1:
                pending += ((start + stop) // 2, stop), (start, (start + stop) // 2)
            else:
                sizes[start] = 0
        for ids, lengths in (
            (np.asarray(a_ids), self.a_lengths),
            (np.asarray(b_ids), self.b_lengths),
        ):
            yield Ragged(
                ids,
                np.searchsorted(
                    sizes_to_offsets(lengths[ids]), sizes_to_offsets(sizes)
                ),
            )

    def _faithful_ids(self, words: bytes) -> tuple[list[int], list[int]] | None:
        text = words.decode()
        a_ids = self._a.encode(text, add_special_tokens=False).ids
        # SentencePiece adds the leading space itself, unless its input is empty.
        b_ids = self._b.encode(text[1:]) or [self._b.piece_to_id(_SPACE_MARKER)]
        decoded = b"".join([self.a_bytes[i] for i in a_ids]), b"".join(
            [self.b_bytes[i] for i in b_ids]
        )
        return (a_ids, b_ids) if decoded == (words, words) else None


@lru_cache(maxsize=1)
def encoder(pair: TokenizerPair) -> PairEncoder:
    """Return the encoder, cached per process and reused across tasks."""
    return PairEncoder(pair)


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of spaces in UTF-8 text whose preceding character is guaranteed not to be whitespace."""
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    return spaces[~_white_space_suffix_mask()[data[spaces - 2], data[spaces - 1]]]


@lru_cache(maxsize=1)
def _white_space_suffix_mask() -> np.ndarray:
    """Return a mask of the two-byte suffixes that can occur when UTF-8 text ends in whitespace."""
    mask = np.zeros((256, 256), np.bool_)
    for *leading, last in (space.encode() for space in _WHITE_SPACE_CHARS):
        mask[leading[-1] if leading else slice(None), last] = True
    return mask


def _byte_bpe_token_bytes(tokenizer: Tokenizer) -> list[bytes]:
    # The file stores printable bytes as themselves and maps the rest to consecutive code points starting at 256.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + i: byte for i, byte in enumerate(unprintable)}
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in tokens
    ]


def _sentencepiece_token_bytes(model: SentencePieceProcessor) -> list[bytes]:
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:-1])
            if model.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in enumerate(pieces)
    ]
