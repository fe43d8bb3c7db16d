import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rimelake.llm.mixing import (
    choose_seeds,
    sample_copy_counts,
    mix_sources,
    source_mix,
    compute_source_targets,
)
from tests.llm.plain import create_docs_df, split_words
from tests.support.tables import collect_rows, collect_sorted_values


def expected_targets(rows: list[dict]) -> dict:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, remaining_weight = 1.5 * sizes.total() - sum(
            capped.values()
        ), sum(weights[s] for s in sizes if s not in capped)
        allocations = {
            source: remaining_budget * weights[source] / remaining_weight
            for source in sizes
            if source not in capped
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | allocations
        capped |= newly_capped


def test_sample_documents(spark, sample_dir, sample_documents):
    targets = expected_targets(sample_documents)
    rows = collect_rows(source_mix(spark, sample_dir))
    sizes = {row["doc_id"]: len(split_words(row["text"])) for row in sample_documents}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    for source, target in targets.items():
        source_rows = [row for row in rows if row["source"] == source]
        size = sum(row["size"] for row in source_rows)
        assert all(
            row["source_size"] == size and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            {row["copies"] for row in source_rows}
            <= {math.floor(target / size), math.ceil(target / size)}
            <= {0, 1, 2}
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.03
        )


def test_targets_with_edge_case_sources_and_cascading_caps(spark):
    sizes = {None: 500, "": 10, "B": 0, "a": 90, "é": 3000, "￿": 260, "🙂": 700}
    rows = [
        {"doc_id": 1, "text": "w " * size or None, "source": source}
        for source, size in sizes.items()
    ]
    targets = dict(
        collect_sorted_values(
            compute_source_targets(create_docs_df(spark, rows)), "source", "target"
        )
    )
    assert targets == pytest.approx(expected_targets(rows))


def test_mix_matches_weights_and_is_independent_of_partitioning(spark):
    rows = [
        {"doc_id": n, "text": "a b", "source": "hot" if n % 4 else None}
        for n in range(8000)
    ]
    docs_df = create_docs_df(spark, rows)
    targets_df = compute_source_targets(
        docs_df, F.when(F.isnull("source"), 2).otherwise(3), budget=1.0
    )
    mixed = collect_sorted_values(mix_sources(docs_df, targets_df), "doc_id", "source")
    assert Counter(source for _, source in mixed) == pytest.approx(
        {"hot": 4800, None: 3200}, rel=0.03
    )
    assert mixed == collect_sorted_values(
        mix_sources(docs_df.repartition(5), targets_df), "doc_id", "source"
    )
    assert mixed != collect_sorted_values(
        mix_sources(docs_df, targets_df, seed=1), "doc_id", "source"
    )


def test_chosen_seed_minimizes_target_error_per_source(spark):
    rows = [(n, (None, "a", "b")[n % 3], n * n) for n in range(60)] + [
        (60, "empty", 0),
        (None, "a", None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    targets_df = compute_source_targets(docs_df, [1], size=F.col("size"))

    def compute_target_errors(sampled_df) -> dict:
        abs_error = F.abs(
            F.sum(F.col("copies") * F.col("document.size")) - F.max("target")
        )
        return dict(
            collect_sorted_values(
                sampled_df.groupBy("document.source").agg(abs_error.alias("miss")),
                "source",
                "miss",
            )
        )

    errors_by_seed = [
        compute_target_errors(sample_copy_counts(docs_df, targets_df, seed))
        for seed in range(4)
    ]
    chosen_errors = compute_target_errors(
        sample_copy_counts(docs_df, choose_seeds(docs_df, targets_df, range(4)))
    )
    assert chosen_errors == {
        source: min(errors[source] for errors in errors_by_seed)
        for source in (None, "a", "b", "empty")
    }
