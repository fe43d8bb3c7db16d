import random

import numpy as np
import pyarrow as pa
import pytest

from rimelake.llm.components import connected_components
from rimelake.llm.minhash import MinHash, ShingleSets
from rimelake.llm.near_dedup import near_duplicate_components, find_near_duplicates
from rimelake.plain_sql import load_sql
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_docs_df,
    expected_near_dedup,
    make_doc_rows,
    prose,
    shingles,
    smallest_reachable,
)
from tests.support.tables import (
    assert_same_rows,
    collect_rows,
    run_sql,
    collect_sorted_values,
)


def test_sample_documents_match_reference(spark, sample_dir, sample_documents):
    result = collect_rows(near_duplicate_components(spark, sample_dir))
    assert_same_rows(result, expected_near_dedup(sample_documents))
    assert_same_rows(result, run_sql(sample_dir, load_sql("near_duplicate_components")))


def test_handles_edge_case_texts_chains_and_threshold_boundary(spark):
    first_words = prose(1, 104).split()
    second_words = prose(2, 104).split()
    chain_words = prose(3, 400).split()
    long_text = prose(4, 50_000)
    boundary_cases = [first_words, first_words[:79], second_words, second_words[:78]]
    sliding_windows = [chain_words[start : start + 100] for start in range(0, 300, 10)]
    rows = make_doc_rows(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            *map(" ".join, boundary_cases + sliding_windows[::-1]),
            long_text,
            mutate_text(long_text, 1, 500),
        ]
    )
    expected = expected_near_dedup(rows)
    assert [row["kept"] for row in expected[2 * len(EDGE_CASE_TEXTS) :][:6]] == [
        True,
        False,
        True,
        True,
        True,
        False,
    ]
    assert_same_rows(find_near_duplicates(create_docs_df(spark, rows)), expected)


def test_splitting_large_buckets_and_clusters_preserves_connectivity(spark):
    original, passage = prose(5, 150), prose(6, 60)
    near_duplicates = [mutate_text(original, seed, 1 + seed % 7) for seed in range(150)]
    indirect_duplicates = [
        mutate_text(near_duplicates[seed], 1000 + seed, 1) for seed in range(6, 150, 7)
    ]
    shared_passage_texts = [
        f"{passage} {prose(100 + seed, 5 + seed)}" for seed in range(40)
    ]
    texts = (
        near_duplicates
        + indirect_duplicates
        + shared_passage_texts
        + [near_duplicates[5]] * 100
    )
    rows = make_doc_rows(random.Random(0).sample(texts, len(texts)))
    assert_same_rows(
        find_near_duplicates(create_docs_df(spark, rows), block_size=12),
        expected_near_dedup(rows),
    )


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits):
    minhash, errors = MinHash(bits=bits), []
    for seed in range(120):
        pair = [prose(seed, 200), mutate_text(prose(seed, 200), seed, seed)]
        packed = minhash.pack(minhash.minima_of(ShingleSets.of(pa.array(pair), 5)))
        assert packed.shape == (2, 192 * bits // 8)
        signatures = minhash.unpack(pa.array([row.tobytes() for row in packed]))
        left, right = map(shingles, pair)
        errors.append(
            minhash.estimate(signatures[0], signatures[1:])[0]
            - len(left & right) / len(left | right)
        )
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.09


def test_connected_components_on_long_chains_and_large_stars(spark):
    shuffled = random.Random(1).sample(range(1000, 1060), 60)
    edges = [
        *zip(range(60), range(1, 61)),
        *zip(shuffled, shuffled[1:]),
        *((3000, leaf) for leaf in range(2000, 2500)),
    ]
    roots = smallest_reachable({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        spark.createDataFrame([*edges, (7, 7), (1, 0)], "doc_id long, root long"),
        tasks=3,
    )
    assert collect_sorted_values(components_df, "doc_id", "root") == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )
