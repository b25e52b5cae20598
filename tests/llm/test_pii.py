"""Test PII detection against reference regexes, and the span model on held-out sentences. All values are synthetic."""

import hashlib
import random
import re

import pytest

from strikemood.llm import pii, queries
from strikemood.llm.pii import find_pii
from strikemood.llm.pii_examples import synthetic_annotations
from tests.helpers import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 9 <= len(digits) <= 15,
    ),
}


def find_pii_by_regex(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in matches
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def model(spark):
    return pii.fit_span_model(synthetic_annotations(spark))


def collect_pii_results(spark, model, texts):
    return (
        find_pii(make_documents_df(spark, list(enumerate(texts))), model)
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )


def test_pii_scan_matches_regex_reference_on_full_corpus(
    spark, data_dir, corpus, model, monkeypatch
):
    monkeypatch.setattr(pii, "fit_span_model", lambda annotated_df: model)
    expected = []
    for doc_id, text in corpus.items():
        serialized = ",".join("%s:%d:%d" % span for span in find_pii_by_regex(text))
        expected.append(
            (
                doc_id,
                *(serialized.count(kind) for kind in PII_RULES),
                hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    assert to_multiset(
        queries.scan_personal_data(spark, data_dir).drop("spans")
    ) == to_multiset(expected)


def test_model_fit_on_empty_table_selects_only_rule_based_spans(spark):
    untrained_model = pii.fit_span_model(synthetic_annotations(spark).limit(0))
    text = "Write to nobody@example.org or call 555 010 4477."
    (row,) = collect_pii_results(spark, untrained_model, [text])
    assert [(span["kind"], span["start"], span["end"]) for span in row["spans"]] == [
        ("email", 9, 27)
    ]


def test_rule_based_spans_match_regex_reference_on_random_and_long_inputs(spark, model):
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        ".",
        "-",
        " ",
        "+1",
        "(",
        "25",
        "5",
        "000",
        "٣",
        "🙂",
        "\n",
        "1.2.3",
        "4111 1111 1111 1111",
        "555-0100",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(1000)]
    texts += [
        "1 " * 50_000,
        "a@" + "b." * 50_000,
        "+1" + " 2" * 50_000,
        "x@y.z 1.2.3.4, " * 5_000,
    ]
    actual = [
        {
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["certain"]
        }
        for row in collect_pii_results(spark, model, texts)
    ]
    assert actual == [set(find_pii_by_regex(text)) for text in texts]


def test_redacts_based_on_format_and_context(spark, model):
    redactions = {
        "🙂 Write to ann.lee [at] example [dot] org today": "🙂 Write to [EMAIL] today",
        "Her phone: 2025550143.": "Her phone: [PHONE].",
        "Reach us on (202) 555-0143 or not at all": "Reach us on [PHONE] or not at all",
        "SSN 219-09-9999, IBAN DE44 5001 0517 5407 3249 31": "SSN [SSN], IBAN [IBAN]",
        "both +1 (202) 555-0143 192.0.2.17 at once": "both [PHONE] [IP] at once",
        "a mistyped card 4012 8888 8888 1882 here": "a mistyped card [CARD] here",
        "from 2001:db8:85a3::8a2e:370 and 192.0.2.1@example.org": "from [IP] and [EMAIL]",
    }
    non_pii_texts = [
        "Order 2025550143 shipped at 10:15:30",
        "tracking no. 9400 1118 9922 3197",
        "pi is 3.1415926535897932",
        "v1.2.3.4567",
    ]
    assert [
        row["redacted"]
        for row in collect_pii_results(spark, model, [*redactions, *non_pii_texts])
    ] == [*redactions.values(), *non_pii_texts]


def test_high_precision_and_recall_on_held_out_sentences(spark, model):
    sentences = synthetic_annotations(spark, 1500, seed=7).collect()
    true_spans = {
        (doc_id, *span)
        for doc_id, sentence in enumerate(sentences)
        for span in sentence.spans
    }
    rows = collect_pii_results(spark, model, [sentence.text for sentence in sentences])
    predictions = {
        (row["doc_id"], span["kind"], span["start"], span["end"]): span["certain"]
        for row in rows
        for span in row["spans"]
    }
    model_spans = {span for span, is_certain in predictions.items() if not is_certain}
    assert len(true_spans & predictions.keys()) > 0.96 * len(true_spans) and len(
        model_spans & true_spans
    ) > 0.96 * len(model_spans) > 0.4 * len(true_spans)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, model, rows):
    result_df = find_pii(with_clashing_columns(make_documents_df(spark, rows)), model)
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, [], text) for doc_id, text in rows]
    )


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model):
    plan = physical_plan(
        find_pii(
            spark.createDataFrame(EDGE_CASE_ROWS, "doc_id long, text string"), model
        )
    )
    assert not re.search("Python|Arrow|Pandas|UDF|Exchange", plan)
