import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import quality_rules
from rimelake.llm.quality import (
    filter_by_quality,
    fit_ratio_model,
    evaluate_quality,
    quality_verdicts,
    read_trusted_documents,
)
from tests.llm.plain import (
    EDGE_CASE_TEXTS,
    mutate_text,
    create_docs_df,
    make_doc_rows,
    prose,
    expected_quality_counts,
)
from tests.support.tables import read_table, collect_rows, collect_sorted_values


def test_sample_documents_match_reference_counts_and_labels(
    spark, sample_dir, sample_documents
):
    verdicts_df = quality_verdicts(spark, sample_dir)
    verdicts_by_id = {row["doc_id"]: row for row in collect_rows(verdicts_df)}
    assert len(verdicts_by_id) == len(sample_documents)
    for row in sample_documents:
        assert (
            expected_quality_counts(row["text"]).items()
            <= verdicts_by_id[row["doc_id"]].items()
        )
    labelled_verdicts = [
        (verdicts_by_id[label["doc_id"]], label["quality"])
        for label in read_table(sample_dir, "labels")
    ]
    assert not any(row["kept"] for row, quality in labelled_verdicts if not quality)
    assert all(
        row["kept"] != row["base_failed"]
        for row, quality in labelled_verdicts
        if quality
    )
    assert not re.search(
        "Python|Pandas|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_keeps_held_out_high_quality_documents(spark, sample_dir, sample_documents):
    high_quality_ids = {
        label["doc_id"]
        for label in read_table(sample_dir, "labels")
        if label["quality"] and label["doc_id"] % 2
    }
    held_out_ids = {
        row["doc_id"]
        for row in sample_documents
        if not expected_quality_counts(row["text"])["base_failed"]
    } & high_quality_ids
    target_df = read_trusted_documents(spark, sample_dir).where(
        F.col("doc_id") % 2 == 0
    )
    assert len(held_out_ids) > 100
    assert held_out_ids <= set(
        collect_sorted_values(
            filter_by_quality(create_docs_df(spark, sample_documents), target_df),
            "doc_id",
        )
    )
    small_batch = [row for row in sample_documents if row["doc_id"] in held_out_ids][:3]
    assert filter_by_quality(create_docs_df(spark, small_batch), target_df).count() == 3


@pytest.mark.parametrize("changes", [0, 4])
def test_keeps_clean_document_when_its_duplicates_are_a_third_of_the_corpus(
    spark, sample_dir, sample_documents, changes
):
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in read_table(sample_dir, "labels")
    }
    valid_docs = (
        row
        for row in sample_documents
        if not expected_quality_counts(row["text"])["base_failed"]
    )
    clean_doc = next(
        row
        for row in valid_docs
        if quality_by_id.get(row["doc_id"]) and 200 < len(row["text"].split()) < 400
    )
    # Synthetic duplicates, each with `changes` words replaced. The target corpus excludes both them and the original.
    duplicate_ids = range(-len(sample_documents) // 2, 0)
    duplicates = [
        {"doc_id": doc_id, "text": mutate_text(clean_doc["text"], doc_id, changes)}
        for doc_id in duplicate_ids
    ]
    target_df = read_trusted_documents(spark, sample_dir).where(
        F.col("text") != clean_doc["text"]
    )
    kept_ids = set(
        collect_sorted_values(
            filter_by_quality(
                create_docs_df(spark, sample_documents + duplicates), target_df
            ),
            "doc_id",
        )
    )
    assert {clean_doc["doc_id"], *duplicate_ids} <= kept_ids
    assert all(quality_by_id.get(doc_id, 1) for doc_id in kept_ids)


def test_small_batch_verdicts_match_full_corpus(spark, sample_dir, sample_documents):
    verdicts = sorted(
        collect_rows(quality_verdicts(spark, sample_dir)), key=lambda row: -row["score"]
    )
    kept_ids = [row["doc_id"] for row in verdicts if row["kept"]][-10:]
    rejected_ids = [
        row["doc_id"] for row in verdicts if not row["kept"] and not row["base_failed"]
    ][:3]
    batch_df = create_docs_df(
        spark,
        [row for row in sample_documents if row["doc_id"] in kept_ids + rejected_ids],
    )
    assert len(rejected_ids) == 3
    assert collect_sorted_values(
        quality_rules(spark, batch_df, sample_dir), "doc_id"
    ) == sorted(kept_ids)


def test_handles_edge_case_and_long_texts_with_empty_target(spark):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        *EDGE_CASE_TEXTS,
        prose(3, 49),
        prose(4, 50),
        half_repeated,
        half_repeated + " " + prose(2, 3),
        prose(5, 80_000),
    ]
    docs_df = create_docs_df(spark, make_doc_rows(texts))
    for row in collect_rows(
        evaluate_quality(docs_df, fit_ratio_model(docs_df.limit(0), docs_df))
    ):
        assert expected_quality_counts(row["document"]["text"]).items() <= row.items()
        assert row["score"] == 0 and row["kept"] != row["base_failed"]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return tokens + list(zip(tokens, tokens[1:]))

    num_buckets = 4096
    texts = ["the cat sat. " * 500, "the cat $$$ " * 300]
    target_counts, raw_counts = Counter(extract_ngrams(texts[0])), Counter(
        extract_ngrams(texts[0]) + extract_ngrams(texts[1])
    )
    target_counts, raw_counts = (
        counts - Counter(set(counts)) for counts in (target_counts, raw_counts)
    )

    def estimate_probability(counts, ngram):
        return (counts[ngram] * target_counts.total() / counts.total() + 4) / (
            target_counts.total() + 4 * num_buckets
        )

    log_ratios = {
        ngram: math.log(
            estimate_probability(target_counts, ngram)
            / estimate_probability(raw_counts, ngram)
        )
        for ngram in raw_counts
    }
    docs_df = create_docs_df(spark, make_doc_rows(texts))
    scored_df = evaluate_quality(
        docs_df, fit_ratio_model(docs_df.where("doc_id = 0"), docs_df, num_buckets)
    )
    for doc_id, score in collect_sorted_values(scored_df, "document.doc_id", "score"):
        doc_ngrams = extract_ngrams(texts[doc_id])
        assert score == pytest.approx(
            sum(map(log_ratios.get, doc_ngrams)) / len(doc_ngrams), abs=1e-5
        )
