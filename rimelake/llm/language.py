"""Language identification: train on a bounded sample of labelled documents, then classify every full text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.batches import Batches, map_batches, slice_batches
from rimelake.llm.corpus import (
    bind,
    read_documents,
    deterministic_uniform,
    text_or_empty,
    extract_words,
)
from rimelake.llm.subwords import (
    NormalizedTexts,
    SubwordClassifier,
    TrainingConfig,
    calibrate,
    train,
)
from rimelake.operators.joins import Lookup

UNDETERMINED_LANGUAGE = "und"

# Vary the excerpt length so the model also learns short texts and calibration can account for length.
_EXCERPT_WORDS = (1, 2, 4, 8, 16, 32)
_EXCERPT_CHARACTERS = 400
_CALIBRATION_FRACTION = 0.15


def train_language_model(
    docs: DataFrame,
    max_documents: int = 4000,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on `text` and `lang`. Rows with no language or no letters yield no examples.

    At most `max_documents` are sampled, by a hash of their id. Each language is sampled in proportion
    to the square root of its size to reduce class imbalance. Each document yields six excerpts of at
    most 400 characters, from anywhere in its text, which bounds the data collected to the driver. Some
    documents are held out for score calibration, but never all documents of a language.
    """
    labelled = docs.filter(F.isnotnull("lang")).select(
        F.xxhash64("doc_id").alias("key"),
        F.col("lang").cast("string"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    keys_with_counts = Lookup(labelled.groupBy("lang").count(), ["lang"]).join_onto(
        labelled.select("key", "lang")
    )
    priority = deterministic_uniform(F.lit(config.seed), F.col("key")) * F.sqrt("count")
    sampled_keys = (
        keys_with_counts.orderBy(priority, "key").limit(max_documents).select("key")
    )

    def sample_excerpts(words):
        def sample_excerpt(num_words):
            start = (
                F.pmod(
                    F.xxhash64("key", num_words),
                    F.greatest(F.size(words) - num_words + 1, F.lit(1)),
                )
                + 1
            )
            return F.left(
                F.array_join(F.slice(words, start.cast("int"), num_words), " "),
                F.lit(_EXCERPT_CHARACTERS),
            )

        return F.transform(F.lit(list(_EXCERPT_WORDS)), sample_excerpt)

    examples = labelled.join(F.broadcast(sampled_keys), "key", "left_semi").select(
        deterministic_uniform(F.col("key")).alias("draw"),
        "lang",
        F.explode(bind(extract_words(F.col("text")), sample_excerpts)).alias("text"),
    )
    examples = examples.filter(F.col("text").rlike(r"\p{L}")).orderBy(
        "draw", "lang", "text"
    )
    table = examples.limit(max_documents * len(_EXCERPT_WORDS)).toArrow()

    is_calibration = pc.less(table["draw"], _CALIBRATION_FRACTION)
    is_calibration = pc.and_(
        is_calibration,
        pc.is_in(
            table["lang"], table.filter(pc.invert(is_calibration))["lang"].unique()
        ),
    )
    train_set = table.filter(pc.invert(is_calibration))
    calibration_set = table.filter(is_calibration)
    model = train(
        train_set["text"].combine_chunks(), train_set["lang"].to_pylist(), config
    )
    return calibrate(
        model,
        calibration_set["text"].combine_chunks(),
        calibration_set["lang"].to_pylist(),
        config.precision,
    )


def identify_languages(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Return doc_id, lang_pred, its calibrated probability `score`, and `rejected` for each input row.

    Predictions use only the text and require no shuffle. A rejected row keeps its top prediction, but
    its score is below the threshold for the model's target precision. Ties are broken by language name,
    ascending. Null texts and texts without letters are labelled "und", scored 0 and rejected, as is
    every text if the model has no labels. Ids are passed through.
    """

    def classify_batches(batches: Batches) -> Iterator[list]:
        labels = np.array([UNDETERMINED_LANGUAGE, *model.labels], object)
        for batch in slice_batches(batches, "text"):
            normalized = NormalizedTexts(batch["text"])
            scores = np.zeros((batch.num_rows, len(labels)))
            if model.labels:
                scores[:, 1:] = (
                    model.probabilities(*model.logits(normalized))
                    * normalized.has_letter[:, None]
                )
            top_index = scores.argmax(axis=1)
            top_score = scores.max(axis=1)
            yield [
                batch["doc_id"],
                labels[top_index],
                top_score,
                (top_index == 0) | (top_score < model.min_score),
            ]

    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_batches(
        texts,
        classify_batches,
        "doc_id long, lang_pred string, score double, rejected boolean",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out a quarter of them from training."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
