import numpy as np
import pyarrow as pa
import pytest

from rimelake.llm.exact_dedup import (
    ChunkingConfig,
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_exact_duplicates,
)
from rimelake.llm.ragged import binary_array, to_flat_bytes
from rimelake.plain_sql import load_sql
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    expected_exact_dedup,
    create_docs_df,
    make_doc_rows,
    prose,
)
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def chunk_texts(texts: list[str]) -> list[list[bytes]]:
    data, offsets = to_flat_bytes(pa.array(texts))
    chunk_offsets, row_indices = ChunkingConfig().cut(data, offsets)
    return [
        binary_array(data, chunk_offsets)
        .take(np.flatnonzero(row_indices == i))
        .to_pylist()
        for i in range(len(texts))
    ]


def test_sample_documents(spark, sample_dir, sample_documents):
    result = collect_rows(exact_duplicate_groups(spark, sample_dir))
    assert_same_rows(result, expected_exact_dedup(sample_documents))
    assert_same_rows(result, run_sql(sample_dir, load_sql("exact_duplicate_groups")))


@pytest.mark.parametrize(
    "chunking",
    [
        ChunkingConfig(),
        ChunkingConfig(least=16, average=64, most=256, fingerprint_bits=2),
    ],
)
def test_deduplicates_edge_case_and_long_texts_despite_fingerprint_collisions(
    spark, chunking
):
    long_text = prose(1, 60_000)
    halves = [prose(2, 900), prose(3, 900)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:6],
        long_text,
        long_text.upper(),
        long_text[:-1] + "z",
        "".join(halves),
        "".join(halves[::-1]),
    ]
    rows = make_doc_rows([*texts, "a" * 2999, "a" * 256, "a" * 512])
    assert_same_rows(
        find_exact_duplicates(create_docs_df(spark, rows), chunking),
        expected_exact_dedup(rows),
    )


def test_chunking_is_independent_of_batch_and_stable_under_insertion():
    text = prose(4, 20_000)
    [chunks] = chunk_texts([text])
    _, _, batched_chunks, shifted_chunks, uniform_chunks = chunk_texts(
        ["x" * 77, "", text, "new start " + text, "a" * 40_000]
    )
    assert batched_chunks == chunks and b"".join(chunks) == text.encode()
    assert len(set(chunks) - set(shifted_chunks)) <= 2 < len(chunks)
    assert max(map(len, chunks + uniform_chunks)) <= ChunkingConfig().most


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "C"), (None, "d")]
    docs_df = create_docs_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    assert collect_sorted_values(drop_exact_duplicates(docs_df), "doc_id", "text") == [
        (1, "a"),
        (3, "C"),
    ]
