"""Test the containment search against a brute-force comparison of every document with every benchmark item."""

import re

import pytest

from strikemood.llm import decontamination, queries
from strikemood.llm.decontamination import drop_contaminated, find_contamination
from strikemood.llm.documents import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)


def brute_force_leaks(rows, items):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    def get_shingles(text, width):
        return set(zip(*(tokenize(text)[offset:] for offset in range(width))))

    items = [
        (item_id, width, get_shingles(text, width))
        for item_id, text in items
        if (width := min(len(tokenize(text)), 5))
    ]
    leaks = []
    for doc_id, text in rows:
        doc_shingles = {
            width: get_shingles(text, width) for width in {item[1] for item in items}
        }
        overlaps = [
            (item_id, len(item_shingles & doc_shingles[width]), len(item_shingles))
            for item_id, width, item_shingles in items
        ]
        leaks += [
            (doc_id, item_id, n_shared, n_shared / size)
            for item_id, n_shared, size in overlaps
            if 5 * n_shared >= 4 * size
        ]
    return leaks


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_leaks_match_brute_force_on_full_corpus(spark, data_dir, corpus):
    expected = brute_force_leaks(
        corpus.items(), read_corpus_table(spark, data_dir, "benchmark").collect()
    )
    actual = queries.find_benchmark_leaks(spark, data_dir).collect()
    assert expected
    assert {(row.doc_id, item_id) for row in actual for item_id in row.item_ids} == {
        leak[:2] for leak in expected
    }


@pytest.mark.parametrize("block_shingles", [decontamination.BLOCK_SHINGLES, 1000])
def test_detects_exact_edited_and_uppercased_items_across_text_lengths(
    spark, monkeypatch, block_shingles
):
    monkeypatch.setattr(decontamination, "BLOCK_SHINGLES", block_shingles)
    generator = TextGenerator()
    items = list(
        enumerate(
            generator.text(n_words)
            for n_words in (2, 3, 5, 6, 9, 14, 30, 54, 120, 700) * 3
        )
    )
    rows = []
    for doc_id in range(300):
        item = generator.edited(
            generator.random.choice(items)[1],
            generator.random.choice((0, 0, 1, 2, 5, 30)),
        )
        item = item.upper().replace(" ", "!!\n") if doc_id % 7 == 0 else item
        rows.append(
            (
                doc_id,
                f"{generator.text(generator.random.choice((0, 20, 3000)))} {item} {generator.text(10)}",
            )
        )
    expected = brute_force_leaks(rows, items)
    assert 100 < len(expected) < 250
    assert to_multiset(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items)
        ).drop("key")
    ) == to_multiset(expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_benchmark_items(spark, rows):
    items = [
        (1, None),
        (2, " ... "),
        (3, "brown fox"),
        (3, "brown fox"),
        (None, "text under the same id"),
        (4, "no id"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    assert to_multiset(
        find_contamination(docs_df, make_benchmark_df(spark, items)).drop("key")
    ) == to_multiset(brute_force_leaks(rows, items))
    clean_rows = [row for row in rows if not brute_force_leaks([row], items)]
    assert to_multiset(
        drop_contaminated(docs_df, make_benchmark_df(spark, items))
    ) == to_multiset(with_clashing_columns(make_documents_df(spark, clean_rows)))


def test_empty_benchmark_keeps_all_rows(spark):
    assert to_multiset(
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
        )
    ) == to_multiset(EDGE_CASE_ROWS)
