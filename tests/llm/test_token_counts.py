import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rimelake.llm.bpe import TokenCounter
from rimelake.llm.corpus import tokenizer_path
from rimelake.llm.token_counts import count_tokens, document_token_counts
from tests.llm.plain import EDGE_CASE_TEXTS, create_docs_df, make_doc_rows, prose
from tests.support.tables import assert_same_rows

VOCABULARY = "byte_bpe_50k.json"

_EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ve",
    "m",
    "ll",
    "d",
    " ",
    "  ",
    "\n",
    " ",
    " ",
    "0",
    "!",
    "é",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=14).map(
    "".join
) | st.text(max_size=30)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(tokenizer_path(VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(tokenizer_path(VOCABULARY))


def expected_counts(rows, library_count) -> list[dict]:
    return [
        {
            "doc_id": row["doc_id"],
            "n_bytes": len((row["text"] or "").encode()),
            "n_tokens": library_count(row["text"]),
        }
        for row in rows
    ]


def test_sample_documents_match_reference(
    spark, sample_dir, sample_documents, library_count
):
    expected = [
        row | {"over_limit": row["n_tokens"] > 512}
        for row in expected_counts(sample_documents, library_count)
    ]
    assert_same_rows(document_token_counts(spark, sample_dir), expected)


def test_handles_edge_case_long_and_duplicate_rows(spark, library_count):
    long_runs = [
        prose(1, 30_000).replace(" ", ""),
        prose(2, 20_000, "ACGT").replace(" ", ""),
        "=" * 100_001,
        " " * 999,
    ]
    rows = (
        make_doc_rows([*EDGE_CASE_TEXTS, *long_runs])
        + [{"doc_id": None, "text": "twice"}] * 2
    )
    assert_same_rows(
        count_tokens(create_docs_df(spark, rows), tokenizer_path(VOCABULARY)),
        expected_counts(rows, library_count),
    )


@settings(database=None, deadline=None, max_examples=400)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_token_counter_matches_tokenizers_library(counter, library_count, texts):
    assert counter.count(pa.array(["", *texts]).slice(1)).tolist() == list(
        map(library_count, texts)
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError):
        TokenCounter(tokenizer_path("word_bpe_49k.json"))
