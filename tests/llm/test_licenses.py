"""Test license scanning against a brute-force match of every template at every word offset."""

import re

import pytest

from strikemood.llm import queries
from strikemood.llm.license_templates import NAME_TEMPLATES, TEMPLATES, LicenseTemplate
from strikemood.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_phrase_offsets(phrase, tokens):
    return [
        i
        for i, token in enumerate(tokens)
        if token == phrase[0] and tokens[i : i + len(phrase)] == phrase
    ]


def brute_force_matches(text, templates):
    doc_words, matches = words(text), []
    for template in templates:
        template_words, key_phrases = words(template.text), [
            words(phrase) for phrase in template.key_phrases
        ]
        tolerance, offsets = len(template_words) // 5, [
            find_phrase_offsets(phrase, template_words)[0] for phrase in key_phrases
        ]
        for anchor in find_phrase_offsets(key_phrases[0], doc_words):
            parts = [
                *zip(key_phrases, offsets),
                *(([word], offset) for offset, word in enumerate(template_words)),
            ]
            matched = [
                any(
                    abs(position - offset - anchor + offsets[0]) <= tolerance
                    for position in find_phrase_offsets(part, doc_words)
                )
                for part, offset in parts
            ]
            if all(matched[: len(key_phrases)]) and matched.count(False) <= tolerance:
                matches.append(
                    (
                        template.label,
                        template.kind,
                        anchor,
                        sum(matched[len(key_phrases) :]) / len(template_words),
                    )
                )
    return matches


def test_license_scan_matches_brute_force_on_full_corpus(spark, data_dir, corpus):
    results = queries.scan_document_licenses(spark, data_dir).collect()
    assert sorted(row.doc_id for row in results) == sorted(corpus)
    for row in results:
        name_matches = brute_force_matches(corpus[row.doc_id], NAME_TEMPLATES)
        starts = [match[2] for match in name_matches]
        labels = sorted({match[0] for match in name_matches})
        assert row[1:6] == (
            len(words(corpus[row.doc_id])),
            len(name_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
    assert {"apache-2.0", "gpl-3.0", "cc-by-nc-4.0"} <= {
        label for row in results for label in row.labels.split(",")
    }


def test_license_scan_matches_brute_force_on_edited_notices(spark):
    generator = TextGenerator()
    notices = [
        generator.edited(template.text, n_edits)
        for template in TEMPLATES
        for n_edits in (0, 1, 2, 5)
    ]
    texts = [
        f"{generator.text(i % 3 * 20)} {notice}\n{generator.random.choice(notices)}"
        for i, notice in enumerate(notices)
    ]
    actual = {
        row.doc_id: list(map(tuple, row.matches))
        for row in scan_licenses(
            make_documents_df(spark, list(enumerate(texts)))
        ).collect()
    }
    assert actual == {
        doc_id: brute_force_matches(text, TEMPLATES)
        for doc_id, text in enumerate(texts)
    }
    assert (
        sum(coverage < 1 for matches in actual.values() for *_, coverage in matches)
        > 10
    )


def test_key_phrases_distinguish_similar_licenses_without_matching_across_documents(
    spark,
):
    labels_by_text = {
        "Licensed under the GNU Lesser General Public License, version 3": [
            "gpl",
            "lgpl-3.0",
        ],
        "licensed under a GNU General Public License (version 2)": ["gpl", "gpl-2.0"],
        "CC BY-NC 4.0, MIT mit\n * LICENSE, mit license": [
            "mit",
            "mit",
            "cc-by-nc-4.0",
        ],
        "submit license, MIT licenses, MIT\u00a0license, MIT": [],
        "License": [],
    }
    result_df = scan_licenses(
        spark.createDataFrame(
            list(enumerate(labels_by_text)), "doc_id long, text string"
        ).coalesce(1)
    )
    assert dict(result_df.select("doc_id", "matches.label").collect()) == dict(
        enumerate(labels_by_text.values())
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, rows):
    assert to_multiset(
        scan_licenses(with_clashing_columns(make_documents_df(spark, rows)))
    ) == to_multiset([(doc_id, len(words(text)), []) for doc_id, text in rows])


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_documents_df(spark, []),
            [LicenseTemplate("own", "use it freely", ("at will",))],
        )
