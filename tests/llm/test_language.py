import zlib

import numpy as np
import pytest

from rimelake.llm.language import (
    identify_languages,
    language_predictions,
    train_language_model,
)
from tests.llm.plain import create_docs_df, make_doc_rows, prose
from tests.support.tables import collect_rows, collect_sorted_values

# Synthetic languages. The first two share most letters, so single words are often ambiguous.
ALPHABETS = {
    "aa": "abcdefghij",
    "bb": "bcdefghijk",
    "cy": "абвгдежзик",
    "zh": "的一是不了人我在有他",
}


@pytest.fixture(scope="module")
def examples() -> list[dict]:
    languages = list(ALPHABETS) * 150
    return [
        {"doc_id": n, "text": prose(n, 60, ALPHABETS[lang]), "lang": lang}
        for n, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_rows = [
        {"doc_id": None, "text": None, "lang": "xx"},
        {"doc_id": -1, "text": "abc", "lang": None},
    ]
    return train_language_model(create_docs_df(spark, examples + invalid_rows))


def test_held_out_sample_documents(spark, sample_dir, sample_documents):
    predictions = {
        row["doc_id"]: row
        for row in collect_rows(language_predictions(spark, sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    assert len(predictions) == len(sample_documents) and all(
        0 <= row["score"] <= 1 for row in predictions.values()
    )
    held_out = [
        row for row in sample_documents if predictions[row["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [predictions[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out]
        )
        >= 0.98
    )


def test_uses_full_text_and_labels_texts_without_letters_undetermined(spark, model):
    mixed_language_text = (
        f"{prose(1, 2000, ALPHABETS['aa'])} {prose(2, 60_000, ALPHABETS['cy'])}"
    )
    texts = [
        None,
        "",
        "12 ½ 🙂 ́ !",
        mixed_language_text,
        prose(3, 9, ALPHABETS["cy"]).upper(),
        "我是人",
    ]
    predictions_df = identify_languages(
        create_docs_df(spark, make_doc_rows(texts)), model
    )
    actual = collect_sorted_values(
        predictions_df, "doc_id", "lang_pred", "score", "rejected"
    )
    assert [row[1:] for row in actual[:3]] == [("und", 0, True)] * 3
    assert [row[1] for row in actual[3:]] == [
        "cy",
        "cy",
        "zh",
    ] and model.labels == tuple(ALPHABETS)


def test_scores_are_calibrated_and_rejection_improves_precision(spark, model):
    true_labels = ["aa", "bb"] * 1500
    texts = [
        prose(10_000 + n, 1 + n // 2 % 6, ALPHABETS[lang])
        for n, lang in enumerate(true_labels)
    ]
    rows = collect_rows(
        identify_languages(create_docs_df(spark, make_doc_rows(texts)), model)
    )
    is_correct = np.array(
        [row["lang_pred"] == true_labels[row["doc_id"]] for row in rows]
    )
    is_rejected = np.array([row["rejected"] for row in rows])
    assert np.mean([row["score"] for row in rows]) == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert (
        0.02 < is_rejected.mean() < 0.6
        and is_correct[~is_rejected].mean() > 0.94 > is_correct[is_rejected].mean()
    )


def test_capped_training_sample_keeps_rare_languages_and_ignores_row_order(
    spark, examples
):
    rows = [row for row in examples if row["lang"] == "aa" or row["doc_id"] < 24]
    forward_model, reversed_model = (
        train_language_model(create_docs_df(spark, train_rows), max_documents=60)
        for train_rows in (rows, rows[::-1])
    )
    assert forward_model.labels == tuple(ALPHABETS) and np.array_equal(
        forward_model.embeddings, reversed_model.embeddings
    )


@pytest.mark.parametrize(("count", "expected"), [(0, ("und", 0)), (1, ("aa", 1))])
def test_model_trained_on_zero_or_one_language(spark, examples, count, expected):
    trivial_model = train_language_model(create_docs_df(spark, examples[:count]))
    assert collect_sorted_values(
        identify_languages(create_docs_df(spark, examples[2:3]), trivial_model),
        "lang_pred",
        "score",
    ) == [expected]
