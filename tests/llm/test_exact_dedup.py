"""Test exact deduplication against an in-memory reference that groups by full text, ignoring ASCII whitespace."""

import hashlib
import re
from collections import defaultdict

import pytest

from strikemood.llm import exact_dedup, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)


def brute_force_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(
            (-len(text or ""), doc_id is None, doc_id)
        )
    return [
        (
            member[2],
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, member in enumerate(sorted(members))
    ]


def assert_matches_brute_force(duplicates_df, rows):
    assert to_multiset(duplicates_df.drop("digest")) == to_multiset(
        [row[:4] for row in brute_force_duplicates(rows)]
    )


def test_duplicates_match_brute_force_on_full_corpus(spark, data_dir, corpus):
    assert to_multiset(queries.group_exact_copies(spark, data_dir)) == to_multiset(
        brute_force_duplicates(corpus.items())
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    assert_matches_brute_force(
        exact_dedup.find_exact_duplicates(
            with_clashing_columns(make_documents_df(spark, rows))
        ),
        rows,
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (2, "a b"), (3, "a\tb"), (4, "a\u00a0b"), (None, " ab")]
    deduped_df = exact_dedup.find_exact_duplicates(
        make_documents_df(spark, rows)
    ).filter("kept")
    assert to_multiset(deduped_df.select("doc_id", "group_size")) == to_multiset(
        [(2, 4), (4, 1)]
    )


@pytest.mark.parametrize(
    "digest",
    [exact_dedup.sha256, lambda content: content[:1]],
    ids=["sha256", "colliding"],
)
def test_deduplicates_hot_key_across_batches_and_salts(spark, monkeypatch, digest):
    monkeypatch.setattr(exact_dedup, "LOCAL_BYTES", 200)
    generator = TextGenerator()
    texts = [generator.text(4) for _ in range(60)]
    rows = [
        (
            n,
            (texts[0] if n % 3 == 0 else generator.random.choice(texts))
            + " " * (n % 7),
        )
        for n in range(900)
    ]
    assert_matches_brute_force(
        exact_dedup.find_exact_duplicates(
            make_documents_df(spark, rows, 7), n_salts=5, digest=digest
        ),
        rows,
    )
