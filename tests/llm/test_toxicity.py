"""Tests for maximal segment search and the toxicity model, including held-out evaluation. The insults are synthetic."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from strikemood.llm import queries, toxicity
from strikemood.llm.documents import read_corpus_table
from strikemood.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)

INSULTS = ("grobnik", "snarfle", "blätchy")


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on short documents (10% toxic) plus 300 near-duplicates of one toxic document."""
    generator = TextGenerator()
    rows = [
        (
            n,
            " ".join(
                [
                    generator.text(40),
                    *generator.random.choices(INSULTS, k=3 * (n % 10 == 0)),
                    generator.text(20),
                ]
            ),
        )
        for n in range(600)
    ]
    rows += [(1000 + 10 * n, f"{rows[0][1]} {generator.text(1)}") for n in range(300)]
    return fit_toxicity(
        make_documents_df(spark, rows),
        labels(spark, [(n, int(n % 10 == 0)) for n, _ in rows] + [(1, None)]),
    )


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    spans = [
        (sum(scores[first : last + 1]), first - last, first, last)
        for last in range(len(scores))
        for first in range(last + 1)
    ]
    score, _, first, last = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return [
        *brute_force_segments(scores[:first], offset),
        (offset + first, offset + last, score),
        *brute_force_segments(scores[last + 1 :], offset + last + 1),
    ]


@given(st.lists(st.sampled_from([-1, -1, -1, -1, -1, 1, 2, 3, 7]), max_size=45))
def test_maximal_segments_match_brute_force(scores):
    positions = [i for i, score in enumerate(scores) if score > 0]
    assert maximal_segments(
        positions, [scores[i] for i in positions], -1
    ) == brute_force_segments(scores)


def test_predicts_held_out_labels_on_full_corpus(spark, data_dir, corpus):
    y_true = dict(
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .dropna()
        .collect()
    )
    scores = queries.score_document_toxicity(spark, data_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(corpus)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scores
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    outcomes = np.array(
        [
            (y_true[row.doc_id], row.predicted)
            for row in scores
            if row.held_out and row.doc_id in y_true
        ]
    )
    assert (
        outcomes[outcomes[:, 0] == 1, 1].mean() > 0.8
        and outcomes[outcomes[:, 0] == 0, 1].mean() < 0.06
    )


def test_held_out_labels_are_excluded_from_training(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_toxicity", lambda docs, train_labels: train_labels
    )
    all_labels = read_corpus_table(spark, data_dir, "labels").collect()
    expected = [
        tuple(row) for row in all_labels if zlib.crc32(str(row.doc_id).encode()) % 5
    ]
    assert to_multiset(queries.fit_corpus_toxicity(spark, data_dir)) == to_multiset(
        expected
    ) and len(expected) < len(all_labels)


def test_scores_match_brute_force_reference(spark, model):
    def compute_expected_score(text):
        lexicon = model.lexicon
        tail = model.tail
        tokens = toxicity._tokenize(pa.array([text]))[0].values
        scores = [
            lexicon.words.get(token, lexicon.stems.get(token >> 32, 0))
            or lexicon.background
            for token in tokens
        ]
        normalized = (
            tail.decay * score - tail.log_rate - math.log(len(tokens))
            for *_, score in brute_force_segments(scores)
        )
        ranked = sorted(normalized, reverse=True)
        candidates = [math.log1p(math.exp(ranked[0])) if ranked else 0]
        for r in range(1, sum(score > 0 for score in ranked) + 1):
            total = sum(ranked[:r])
            orderings = math.factorial(r) * math.factorial(r - 1)
            candidates.append(
                total + math.log(orderings / (2 * (total + r)) ** (r - 1))
            )
        return 1 / (
            1 + math.exp(-model.intercept - model.slope * math.log1p(max(candidates)))
        )

    generator = TextGenerator()
    texts = [
        f" {generator.text(gap)} ".join([generator.text(5), *INSULTS[:n]])
        for n in range(4)
        for gap in (1, 3, 30)
    ]
    actual = dict(
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
        .select("doc_id", "score")
        .collect()
    )
    assert actual == pytest.approx(dict(enumerate(map(compute_expected_score, texts))))


def test_finds_all_passages_in_long_document_without_length_bias(spark, model):
    generator = TextGenerator()
    passages = ["Grobnik, you SNARFLE", "BLÄTCHY grobnik 🙂 blätchy"]
    text = (
        f"İ {generator.text(9000)} {passages[0]}! {generator.text(9000)} {passages[1]}"
    )
    docs = make_documents_df(spark, [(1, text), (2, generator.text(30_000))])
    toxic, clean = score_toxicity(docs, model).orderBy("doc_id").collect()
    assert [text[passage.start : passage.end] for passage in toxic.passages] == passages
    assert toxic.score > 0.9 and clean.score < 0.1 and not clean.passages


def test_near_duplicates_do_not_mark_neutral_words_as_toxic(model):
    assert (model.lexicon.words > 0).sum() == len(INSULTS)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows_and_empty_input(spark, model, rows):
    docs = with_clashing_columns(
        make_documents_df(spark, rows + [(None, "snarfle grobnik")] * len(rows))
    )
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert score_toxicity(docs, model).filter(
        "score BETWEEN 0 AND 1"
    ).count() == 2 * len(rows)


@pytest.mark.parametrize(
    "known", [[], [(4, 1), (5, 1), (1, 0), (None, 0)], [(4, 1), (5, 0), (5, 0), (7, 0)]]
)
def test_finds_no_passages_with_too_few_labels(spark, known):
    docs = with_clashing_columns(make_documents_df(spark, EDGE_CASE_ROWS))
    scores = score_toxicity(docs, fit_toxicity(docs, labels(spark, known))).collect()
    assert all(row.score < 0.5 and not row.passages for row in scores)


def test_raises_when_lexicon_exceeds_max_words(spark):
    generator = TextGenerator()
    rows = [
        (n, generator.text(30) + f" {' '.join(INSULTS)}" * (n % 10 == 0))
        for n in range(200)
    ]
    with pytest.raises(ValueError, match="max_words"):
        fit_toxicity(
            make_documents_df(spark, rows),
            labels(spark, [(n, int(n % 10 == 0)) for n, _ in rows]),
            max_words=2,
        )
