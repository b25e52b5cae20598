"""Fixtures for the corpus tests."""

import pytest

from strikemood.llm import components
from strikemood.llm.documents import read_corpus_table
from strikemood.operators import sizing


@pytest.fixture(scope="session")
def corpus(spark, data_dir):
    """Return the text of every input document, keyed by document ID."""
    return {
        row.doc_id: row.text or ""
        for row in read_corpus_table(spark, data_dir).collect()
    }


@pytest.fixture
def large_table_plans(monkeypatch):
    """Force large-table query plans by disabling small-input optimizations and lowering the hot-key threshold."""
    monkeypatch.setattr(sizing, "SMALL_SOURCE_BYTES", 0)
    monkeypatch.setattr(sizing, "HOT_KEY_ROWS", 5)
    monkeypatch.setattr(components, "ONE_TASK_EDGES", 0)
