"""Test mixing targets against hand-computed and brute-force values, and check that sampling approximates them."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit, when

from strikemood.llm import mixing, queries
from strikemood.llm.documents import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)


def brute_force_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = sum(source_sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if targets[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def compute_repetition_rates(docs_df, size_col=None):
    sources_df = mixing.source_sizes(
        docs_df, mixing.word_count() if size_col is None else size_col
    )
    return mixing.repetition_rates(mixing.with_cyclic_weights(sources_df, (1, 2, 3)))


def test_mix_plan_matches_brute_force_on_full_corpus(spark, data_dir, corpus):
    doc_sources = dict(
        read_corpus_table(spark, data_dir).select("doc_id", "source").collect()
    )
    doc_sizes = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text))
        for doc_id, text in corpus.items()
    }
    source_sizes = Counter()
    sum_squares = Counter()
    sampled_sizes = Counter()
    for doc_id, size in doc_sizes.items():
        source_sizes[doc_sources[doc_id]] += size
        sum_squares[doc_sources[doc_id]] += size**2
    targets = brute_force_targets(source_sizes)

    plan = queries.plan_source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in plan) == sorted(corpus)
    for row in plan:
        source = doc_sources[row.doc_id]
        assert (row.size, row.source_size, row.target) == (
            doc_sizes[row.doc_id],
            source_sizes[source],
            pytest.approx(targets[source]),
        )
        assert (
            row.taken == row.n_copies * row.size
            and abs(row.n_copies - row.target / row.source_size) < 1
        )
        sampled_sizes[source] += row.taken
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= 2 * sum_squares[source] ** 0.5
        for source in source_sizes
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    source_sizes = {
        "B": 900,
        "a": 10,
        "b": 70,
        "é": 0,
        "🙂": 95,
        "\uffff": 125,
        None: 300,
    }
    docs_df = spark.createDataFrame(
        [(doc_id, *entry) for doc_id, entry in enumerate(source_sizes.items())],
        "doc_id long, source string, n long",
    )
    targets = dict(
        compute_repetition_rates(docs_df, col("n")).select("source", "target").collect()
    )
    assert targets == pytest.approx(
        {"B": 300, "a": 30, "b": 210, "é": 0, "\uffff": 375, "🙂": 285, None: 300}
    )
    assert targets == pytest.approx(brute_force_targets(source_sizes))


def test_skewed_source_approximates_target_regardless_of_partitioning(
    spark, large_table_plans
):
    source_col = when(col("id") % 3 == 0, "hot").when(
        col("id") % 50 > 0, concat(lit("s"), col("id") % 4)
    )
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"),
        source_col.alias("source"),
        lit("a b c").alias("text"),
    )
    rates_df = compute_repetition_rates(docs_df)
    mixed_rows = mixing.mix_sources(docs_df, rates_df).collect()
    source_counts = Counter(row.source for row in mixed_rows)
    assert {
        source: 3 * count for source, count in source_counts.items()
    } == pytest.approx(dict(rates_df.select("source", "target").collect()), 0.04)
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 3
    assert to_multiset(
        mixing.mix_sources(docs_df.repartition(5), rates_df)
    ) == to_multiset(mixed_rows)
    assert to_multiset(mixing.mix_sources(docs_df, rates_df, seed=7)) != to_multiset(
        mixed_rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_single_source_mix_preserves_edge_case_rows(spark, rows):
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).withColumn(
        "source", lit(None).cast("string")
    )
    assert to_multiset(
        mixing.mix_sources(docs_df, compute_repetition_rates(docs_df))
    ) == to_multiset(docs_df.withColumn("copy_no", lit(0)))
