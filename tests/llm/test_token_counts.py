"""Test token counts against the tokenizers library."""

import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strikemood.llm import queries, token_counts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    with_clashing_columns,
)

TOKENIZER_FILE = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
TEXT_FRAGMENTS = [
    *"'''  \n\t\r\x1c\x85\xa0\u2003\u180e.!=019aaelsStdmrvé東🙂\u0301½",
    "ll",
    "re",
    "the",
    "<|endoftext|>",
    "<|end",
]


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(TOKENIZER_FILE)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def vocabulary():
    return token_counts.load_vocabulary(TOKENIZER_FILE)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_token_counts_match_library_on_arbitrary_batches(expected, vocabulary, texts):
    counts = token_counts._count_batch(pa.array(texts), vocabulary, {})
    assert counts.tolist() == [expected(text) for text in texts]


def test_token_counts_match_library_on_full_corpus(spark, data_dir, corpus, expected):
    expected_counts = [
        (doc_id, len(text.encode()), expected(text)) for doc_id, text in corpus.items()
    ]
    assert to_multiset(queries.count_document_tokens(spark, data_dir)) == to_multiset(
        [(*row, row[2] > 1024) for row in expected_counts]
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_handles_edge_case_rows(spark, expected, rows):
    counts_df = token_counts.count_tokens(
        with_clashing_columns(make_documents_df(spark, rows)), TOKENIZER_FILE
    )
    assert to_multiset(counts_df) == to_multiset(
        [(doc_id, len((text or "").encode()), expected(text)) for doc_id, text in rows]
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.load_vocabulary(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
