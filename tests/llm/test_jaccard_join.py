"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from strikemood.llm import jaccard_join, queries
from strikemood.llm.arrays import Ragged, sizes_to_offsets
from strikemood.llm.jaccard_join import (
    Similarity,
    drop_near_duplicates,
    link_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    make_documents_df,
    reference_connected_components,
    with_clashing_columns,
)


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(texts, width, threshold_pct):
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, width))) for doc_id, text in texts.items()
    }

    def is_similar(left, right):
        min_size, max_size = sorted((len(left), len(right)))
        passes_size_filter = 100 * min_size >= threshold_pct * max_size > 0
        return passes_size_filter and (100 + threshold_pct) * len(
            left & right
        ) >= threshold_pct * (min_size + max_size)

    roots = reference_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    cluster_sizes = Counter(roots.values())
    return [
        (doc_id, len(shingle_sets[doc_id]), root, cluster_sizes[root], root == doc_id)
        for doc_id, root in roots.items()
    ]


def make_near_duplicate_texts():
    """Generate a large near-duplicate cluster, a chain of edits, truncated copies and texts sharing a passage."""
    generator = TextGenerator()
    base = generator.text(120)
    passage = generator.text(60)
    texts = [generator.edited(base, generator.random.randrange(6)) for _ in range(150)]
    chain = [generator.text(150)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 2))
    truncated = [" ".join(base.split()[:n_words]) for n_words in range(60, 120, 4)]
    overlapping = [
        f"{generator.text(generator.random.choice((3, 6, 12, 80)))} {passage}"
        for _ in range(60)
    ]
    texts += (
        chain + truncated + overlapping + [base.upper()] * 40 + ["a b", "A\tb", "a b c"]
    )
    generator.random.shuffle(texts)
    return dict(enumerate(texts))


def test_clusters_match_brute_force_on_full_corpus(spark, data_dir, corpus):
    assert to_multiset(queries.group_near_copies(spark, data_dir)) == to_multiset(
        brute_force_clusters(corpus, 4, 85)
    )


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (2, 50)])
def test_finds_clusters_spanning_multiple_blocks(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 16)
    texts = make_near_duplicate_texts()
    result_df = link_near_duplicates(
        make_documents_df(spark, list(texts.items())), Similarity(width, percent / 100)
    )
    assert to_multiset(result_df.drop("key")) == to_multiset(
        brute_force_clusters(texts, width, percent)
    )


def test_finds_clusters_without_broadcast(spark, large_table_plans):
    texts = make_near_duplicate_texts()
    result_df = link_near_duplicates(
        make_documents_df(spark, list(texts.items())), Similarity(4, 0.9)
    )
    assert to_multiset(result_df.drop("key")) == to_multiset(
        brute_force_clusters(texts, 4, 90)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(40)]
    rows = [
        (1, " ".join(words[:20])),
        (2, " ".join(words[:17])),
        (3, " ".join(words[20:])),
        (4, " ".join(words[24:])),
    ]
    result_df = link_near_duplicates(
        make_documents_df(spark, rows), Similarity(1, 0.85)
    )
    assert dict(result_df.select("doc_id", "component_id").collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_keeps_one_row_per_cluster_for_edge_case_rows(spark, rows):
    deduped_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert to_multiset(deduped_df) == to_multiset(
        with_clashing_columns(
            make_documents_df(spark, [row for row in set(rows) if row[0] != 6])
        )
    )


def test_block_product_matches_dense_matrix_product(monkeypatch):
    monkeypatch.setattr(jaccard_join, "_PANEL_COLUMNS", 16)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 400)) < np.linspace(0, 0.2, 400) for n_rows in (70, 90)
    )
    blocks = [
        Ragged(np.nonzero(dense)[1], sizes_to_offsets(dense.sum(axis=1)))
        for dense in (left, right)
    ]
    assert (jaccard_join.multiply_blocks(*blocks) == left.astype(int) @ right.T).all()
