"""License scanning with a positional index of each template's rarest words."""

from collections.abc import Callable, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strikemood.llm import arrays
from strikemood.llm.arrays import Ragged
from strikemood.llm.license_templates import TEMPLATES, LicenseTemplate

# Within a batch, word w of text t has position t * _TEXT_POSITION_STRIDE + w, so that no match spans two texts.
_TEXT_POSITION_STRIDE = 2**32
_MATCHES_SCHEMA = (
    "array<struct<label: string, kind: string, word: long, coverage: double>>"
)

Postings = Callable[[int], np.ndarray]


class _IndexedTemplate(NamedTuple):
    """An encoded template: word IDs, offsets of key phrases and rarest words, and match tolerance (``leeway``)."""

    label: str
    kind: str
    words: np.ndarray
    key_phrases: list[range]
    rarest: np.ndarray
    leeway: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Match license templates against each document and return ``doc_id, n_words, matches``.

    Words are runs of ASCII letters, digits and other scripts, with only A-Z lowercased. A template matches at each
    zero-based ``word`` offset where its first key phrase starts, provided the other key phrases are present and
    ``coverage``, the fraction of its words found, is at least ``min_coverage``. Each word or phrase may be shifted
    by up to the number of words allowed to be missing.

    The first pass computes the document frequency of each template word. The second looks up only the words with
    the highest inverse document frequency, enough that every match contains two, so frequencies never affect
    the result. Null text has no words. Null IDs and duplicate rows pass through; other columns are ignored.
    Text is never truncated, and empty input returns an empty result.
    """
    template_words = _tokenize(
        pa.array([template.text for template in templates], pa.string())
    )
    vocabulary = pd.Index(np.unique(template_words.values))
    doc_freqs = _document_frequencies(docs, vocabulary)
    index = [
        _index_template(
            template, template_words.row(i), vocabulary, doc_freqs, min_coverage
        )
        for i, template in enumerate(templates)
    ]

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = _tokenize(batch["text"])
        postings = _build_postings(words, vocabulary)
        matches = [[] for _ in range(batch.num_rows)]
        for entry in index:
            for position, coverage in zip(
                *_verify_candidates(
                    entry, _find_candidate_starts(entry, postings), postings
                )
            ):
                row, word_offset = divmod(position, _TEXT_POSITION_STRIDE)
                matches[row].append((entry.label, entry.kind, word_offset, coverage))
        return {"doc_id": batch["doc_id"], "n_words": words.sizes, "matches": matches}

    return arrays.map_texts(
        docs, scan_batch, f"doc_id long, n_words long, matches {_MATCHES_SCHEMA}"
    )


def _tokenize(texts: pa.Array) -> Ragged:
    return arrays.word_hashes(pc.ascii_lower(texts), arrays.ALPHANUMERIC_MASK)


def _find_vocabulary_words(
    words: Ragged, vocabulary: pd.Index
) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and positions of the words found in the template vocabulary."""
    word_ids = vocabulary.get_indexer(words.values)
    indices = np.flatnonzero(word_ids >= 0)
    rows = words.row_of(indices)
    return (
        word_ids[indices],
        rows * _TEXT_POSITION_STRIDE + indices - words.offsets[rows],
    )


def _document_frequencies(docs: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    def count_documents(batch: pa.RecordBatch) -> dict:
        word_ids, positions = _find_vocabulary_words(
            _tokenize(batch["text"]), vocabulary
        )
        doc_word_keys = pd.unique(
            positions // _TEXT_POSITION_STRIDE * len(vocabulary) + word_ids
        )
        return dict(
            zip(
                ("word", "n"),
                np.unique(doc_word_keys % len(vocabulary), return_counts=True),
            )
        )

    counts = (
        arrays.map_texts(docs, count_documents, "word long, n long", ())
        .groupBy("word")
        .sum("n")
        .toArrow()
    )
    return np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), len(vocabulary))


def _index_template(
    template: LicenseTemplate,
    hashes: np.ndarray,
    vocabulary: pd.Index,
    doc_freqs: np.ndarray,
    min_coverage: float,
) -> _IndexedTemplate:
    def find_phrase_offsets(phrase: str) -> range:
        phrase_hashes = _tokenize(pa.array([phrase])).values
        for start in range(len(hashes)):
            if len(phrase_hashes) and np.array_equal(
                hashes[start : start + len(phrase_hashes)], phrase_hashes
            ):
                return range(start, start + len(phrase_hashes))
        raise ValueError(f"the key phrase {phrase!r} is not in its template")

    word_ids = vocabulary.get_indexer(hashes)
    tolerance = min(int(len(word_ids) * (1 - min_coverage) + 1e-9), len(word_ids) - 1)
    rarest_offsets = np.argsort(doc_freqs[word_ids], kind="stable")[: tolerance + 2]
    key_phrases = [
        find_phrase_offsets(phrase)
        for phrase in template.key_phrases or (template.text,)
    ]
    return _IndexedTemplate(
        template.label, template.kind, word_ids, key_phrases, rarest_offsets, tolerance
    )


def _build_postings(words: Ragged, vocabulary: pd.Index) -> Postings:
    word_ids, positions = _find_vocabulary_words(words, vocabulary)
    return cache(lambda word_id: positions[word_ids == word_id])


def _find_candidate_starts(entry: _IndexedTemplate, postings: Postings) -> np.ndarray:
    """Return candidate start positions on which two of the template's rarest words agree within tolerance."""
    starts = np.sort(
        np.concatenate(
            [postings(entry.words[offset]) - offset for offset in entry.rarest]
        )
    )
    if len(entry.rarest) - entry.leeway < 2:
        return starts
    return starts[:-1][np.diff(starts) <= 2 * entry.leeway]


def _verify_candidates(
    entry: _IndexedTemplate, candidates: np.ndarray, postings: Postings
) -> tuple[list[int], list[float]]:
    """Return the first key phrase's position and the coverage for each match near a candidate."""
    if not len(candidates):
        return [], []

    def find_template_starts(offsets: Sequence[int]) -> np.ndarray:
        starts = postings(entry.words[offsets[0]]) - offsets[0]
        for offset in offsets[1:]:
            starts = starts[
                _has_position_within(postings(entry.words[offset]), starts + offset, 0)
            ]
        return starts

    starts = find_template_starts(entry.key_phrases[0])
    for required_starts in (
        candidates,
        *map(find_template_starts, entry.key_phrases[1:]),
    ):
        starts = starts[_has_position_within(required_starts, starts, entry.leeway)]
    n_found = sum(
        _has_position_within(postings(word_id), starts + offset, entry.leeway)
        for offset, word_id in enumerate(entry.words)
    )
    is_match = n_found >= len(entry.words) - entry.leeway
    return (starts[is_match] + entry.key_phrases[0].start).tolist(), (
        n_found[is_match] / len(entry.words)
    ).tolist()


def _has_position_within(
    positions: np.ndarray, expected: np.ndarray, tolerance: int
) -> np.ndarray:
    return np.searchsorted(positions, expected - tolerance) < np.searchsorted(
        positions, expected + tolerance, side="right"
    )
