import hashlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimelake.llm.passage_dedup import (
    remove_repeated_passages,
    repeated_passage_removal,
)
from rimelake.llm.ragged import to_flat_bytes
from rimelake.llm.suffixes import compute_bucket_runs, find_repeated_windows
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_docs_df,
    make_doc_rows,
    prose,
    expected_passage_dedup,
)
from tests.support.tables import assert_same_rows, read_table

SMALL_TEXTS = st.lists(
    st.text("ab\0", max_size=60).map(str.encode), min_size=1, max_size=6
)


def test_sample_documents_match_reference(spark, smallest_dir):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["remaining"]),
            "n_spans": len(row["spans"]),
            "kept_sha256": hashlib.sha256(row["remaining"]).hexdigest(),
        }
        for row in expected_passage_dedup(read_table(smallest_dir, "documents"), 200)
    ]
    assert_same_rows(repeated_passage_removal(spark, smallest_dir), expected)


@pytest.mark.parametrize("max_bucket", [1024, 4, 1])
def test_handles_boundaries_periodic_text_and_oversized_buckets(spark, max_bucket):
    at_threshold, below_threshold, split_text, passage, repeated_text, long_text = (
        prose(seed, 100 if seed < 5 else 30_000) for seed in range(6)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"1{at_threshold[:200]}2",
            f"3{at_threshold[:200]}4",
            at_threshold[:200],
            f"1{below_threshold[:199]}2",
            f"3{below_threshold[:199]}4",
        ),
        *(split_text[:150], split_text[150:300], split_text),
        *(
            f"{prose(10 + seed, seed * 5)}é{passage}è{prose(50 + seed, 40)}"
            for seed in range(12)
        ),
        *(mutate_text(passage, seed, 2) for seed in range(12)),
        *[prose(9, 120)] * 9,
        *(
            f"{repeated_text}|{repeated_text}",
            "z" * 200,
            "y" * 201,
            "xw" * 100 + "x",
            "vu" * 101,
            long_text,
            long_text[90_000:90_300],
        ),
    ]
    rows = make_doc_rows(texts)
    assert_same_rows(
        remove_repeated_passages(create_docs_df(spark, rows), max_bucket=max_bucket),
        expected_passage_dedup(rows, 200),
    )


@settings(database=None, deadline=None)
@given(SMALL_TEXTS, st.integers(1, 20))
def test_find_repeated_windows_matches_brute_force(texts, window_size):
    data, offsets = to_flat_bytes(pa.array(texts))
    windows = {
        offset + start: text[start : start + window_size]
        for text, offset in zip(texts, offsets)
        for start in range(len(text) - window_size + 1)
    }
    counts = Counter(windows.values())
    assert find_repeated_windows(data, offsets, window_size).tolist() == [
        position for position, window in windows.items() if counts[window] > 1
    ]


@settings(database=None, deadline=None)
@given(SMALL_TEXTS, st.integers(1, 12), st.integers(0, 8))
def test_each_window_is_bucketed_once_and_equal_windows_share_a_bucket(
    texts, gram_size, extra_bytes
):
    window_size = gram_size + extra_bytes
    buckets_by_window = defaultdict(set)
    covered = []
    for text_index, run_start, run_length, bucket, _ in zip(
        *compute_bucket_runs(*to_flat_bytes(pa.array(texts)), window_size, gram_size)
    ):
        for start in range(run_start, run_start + run_length):
            covered.append((text_index, start))
            buckets_by_window[texts[text_index][start : start + window_size]].add(
                bucket
            )
    assert covered == [
        (text_index, start)
        for text_index, text in enumerate(texts)
        for start in range(len(text) - window_size + 1)
    ]
    assert all(len(buckets) == 1 for buckets in buckets_by_window.values())
