"""Test token alignment and link statistics against full-text encoding with tokenizers and sentencepiece."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from strikemood.llm import queries, token_links
from strikemood.llm.alignment import align_tokens
from strikemood.llm.fragments import INVALID_FRAGMENT, Fragment, build_fragment
from strikemood.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)

TOKENIZER_FILES = [
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
]
TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x1c",
    "\x85",
    "\u180e",
]
TEXT_FRAGMENTS += [
    "'s",
    "'ll",
    "'",
    "é",
    "the",
    "a",
    "tokenization",
    "2025",
    "...",
    "東京",
    "🙂",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<0x41>", "\ufffd", "\x00"]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load(*TOKENIZER_FILES)


@pytest.fixture(scope="module")
def encode():
    """Return a function that encodes text with tokenizers A and B into lists of ``(token_id, end_byte)``."""
    tokenizer_a = Tokenizer.from_file(TOKENIZER_FILES[0])
    tokenizer_b = SentencePieceProcessor(model_file=TOKENIZER_FILES[1])
    tokenizer_a.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = tokenizer_b.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("\u2581", " ").encode()
        )

    def encode_text(text):
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return [], []
        b_ends = accumulate(len(get_piece_bytes(token_id)) for token_id in b_ids)
        return list(zip(a_encoding.ids, accumulate(map(len, a_encoding.tokens)))), list(
            zip(b_ids, b_ends)
        )

    return encode_text


def find_aligned_groups(a_tokens, b_tokens):
    shared_ends = {end for _, end in a_tokens} & {end for _, end in b_tokens}

    def split_into_groups(tokens):
        bounds = [
            0,
            *(i + 1 for i, (_, end) in enumerate(tokens) if end in shared_ends),
        ]
        return [
            [token_id for token_id, _ in tokens[start:stop]]
            for start, stop in pairwise(bounds)
        ]

    return list(zip(split_into_groups(a_tokens), split_into_groups(b_tokens)))


def find_overlapping_tokens(a_tokens, b_tokens):
    """Return the ID pairs of A and B tokens whose byte ranges overlap."""

    def map_bytes_to_tokens(tokens):
        return [
            token
            for (_, start), token in pairwise([(None, 0), *tokens])
            for _ in range(start, token[1])
        ]

    return [
        (a[0], b[0])
        for a, b in set(
            zip(map_bytes_to_tokens(a_tokens), map_bytes_to_tokens(b_tokens))
        )
    ]


def expected_alignments(rows, encode):
    for doc_id, text in rows:
        a_tokens, b_tokens = encode(text)
        group_sizes = (
            [len(group[side]) for group in find_aligned_groups(a_tokens, b_tokens)]
            for side in (0, 1)
        )
        yield (
            doc_id,
            [token_id for token_id, _ in a_tokens],
            [token_id for token_id, _ in b_tokens],
            *group_sizes,
        )


def expected_summaries(rows, encode):
    encoded = [(doc_id, *encode(text)) for doc_id, text in rows]
    links_per_doc = [
        find_overlapping_tokens(a_tokens, b_tokens) for _, a_tokens, b_tokens in encoded
    ]
    counts = Counter(link for links in links_per_doc for link in links)
    max_counts = defaultdict(int)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, a_tokens, b_tokens), links in zip(encoded, links_per_doc):
        groups = find_aligned_groups(a_tokens, b_tokens)
        serialized = ";".join(
            "|".join(",".join(map(str, token_ids)) for token_ids in group)
            for group in groups
        )
        digest = hashlib.sha256(serialized.encode()).digest() if groups else None
        scores = sum(counts[link] == max_counts[link[1]] for link in links), sum(
            counts[link] for link in links
        )
        yield (
            doc_id,
            len(a_tokens),
            len(b_tokens),
            len(groups),
            len(links),
            digest,
            *scores,
        )


def make_edge_case_rows(n_rows):
    rng = random.Random(n_rows)
    rows = [
        (100 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40))))
        for i in range(n_rows)
    ]
    return [
        *rows,
        (20, "a mark \u2581 that comes back as a blank"),
        (21, "fine words " * 30 + "\u2581"),
        (22, " "),
    ]


def test_fragment_merge_is_associative_and_independent_of_split_points(encode):
    rng = random.Random(0)
    a_tokens, b_tokens = (
        np.array(tokens, np.int32)
        for tokens in encode("".join(rng.choices(TEXT_FRAGMENTS, k=60)))
    )

    def make_fragment(start, stop):
        in_range = (
            tokens[(tokens[:, 1] > start) & (tokens[:, 1] <= stop)]
            for tokens in (a_tokens, b_tokens)
        )
        return build_fragment(*(column for tokens in in_range for column in tokens.T))

    def to_tuple(fragment):
        parts = fragment.prefix, fragment.closed, fragment.suffix
        return [
            [values.tolist() for values in part] for part in parts
        ], fragment.has_cut

    for _ in range(500):
        start = rng.randrange(a_tokens[-1, 1])
        bounds = list(accumulate([start, *rng.choices([0, 1, 2, 3, 5, 30], k=3)]))
        x, y, z = (make_fragment(*byte_range) for byte_range in pairwise(bounds))
        assert (
            to_tuple((x + y) + z)
            == to_tuple(x + (y + z))
            == to_tuple(make_fragment(start, bounds[-1]))
        )
        assert (
            to_tuple(Fragment() + x) == to_tuple(x + Fragment()) == to_tuple(x)
            and (x + INVALID_FRAGMENT + y).is_spoilt
        )


@pytest.mark.parametrize(("range_bytes", "fan_in"), [(2**15, 16), (3, 4)])
def test_edge_case_alignment_is_independent_of_range_size(
    spark, tokenizers, encode, range_bytes, fan_in
):
    rows = [*make_edge_case_rows(150), *EDGE_CASE_ROWS[:-2]]
    aligned_df = align_tokens(
        make_documents_df(spark, rows), tokenizers, range_bytes, fan_in
    )
    assert to_multiset(aligned_df) == to_multiset(
        list(expected_alignments(rows, encode))
    )


@pytest.mark.parametrize("broadcast_pairs", [token_links.BROADCAST_PAIRS, 0])
def test_edge_case_scores_match_with_broadcast_lookup_and_join(
    spark, tokenizers, encode, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(token_links, "BROADCAST_PAIRS", broadcast_pairs)
    aligned_df = align_tokens(
        with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS)), tokenizers
    )
    result_df = token_links.summarise_alignments(
        aligned_df, token_links.count_links(aligned_df, tokenizers), tokenizers
    )
    assert to_multiset(result_df) == to_multiset(
        list(expected_summaries(EDGE_CASE_ROWS, encode))
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_table_without_tokens_has_no_links(spark, tokenizers, rows):
    aligned_df = align_tokens(make_documents_df(spark, rows), tokenizers)
    result_df = token_links.summarise_alignments(
        aligned_df, token_links.count_links(aligned_df, tokenizers), tokenizers
    )
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, 0, 0, 0, 0, None, 0, 0) for doc_id, _ in rows]
    )


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
            TOKENIZER_FILES[1],
        )


def test_alignment_query_matches_libraries_on_full_corpus(
    spark, data_dir, corpus, encode
):
    expected = [
        (*row[:5], *row[6:], row[5].hex() if row[5] else "")
        for row in expected_summaries(corpus.items(), encode)
    ]
    assert to_multiset(queries.align_document_tokens(spark, data_dir)) == to_multiset(
        expected
    )
