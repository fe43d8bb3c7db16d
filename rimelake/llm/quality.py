"""Quality filtering: repetition and symbol counts, and a likelihood ratio against trusted text.

Tokens are runs of ASCII punctuation and the words between them, with case preserved. Unigrams and
bigrams are hashed into buckets. The trusted target and the raw corpus each define a multinomial over
the buckets, and a document's score is the mean log ratio of the two over its n-grams. Text similar to
the target scores near zero or above; text whose n-grams occur only in the raw corpus scores well below.
Exact and near duplicates count once in each multinomial, so duplication does not lower a text's score.

Everything here is a Spark SQL expression, and each document is scored independently of other rows.
"""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.corpus import (
    WORD_PATTERN,
    bind,
    checkpoint_and_clean_shuffle,
    read_documents,
    semi_join,
    text_or_empty,
    extract_words,
)
from rimelake.operators.frames import with_computed_columns
from rimelake.operators.joins import Lookup
from rimelake.sources.tables import Inputs

_PUNCTUATION = re.escape(string.punctuation)
_TOKEN_PATTERN = f"[^{string.whitespace}{_PUNCTUATION}]+|[{_PUNCTUATION}]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"

# Log ratios and weights are fixed-point integers (millionths), so scores do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000
_PRIOR_COUNT = 4

# Near duplicates are detected with a bottom-k sketch: the smallest hashes of a text's word shingles.
_SHINGLE_WORDS = 5
_SKETCH_SIZE = 15


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that must all be met. A score of -0.25 means 22% less likely per n-gram than in raw text."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.25


@dataclass(frozen=True)
class RatioModel:
    """Per-bucket log(probability in the target / probability in the raw corpus), in millionths."""

    log_ratios: tuple[int, ...]

    def score(self, text: Column) -> Column:
        """Return the mean log ratio over all n-grams of `text`, or 0 if it has none."""
        ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<long>")

        def get_log_ratio(ngram_hash: Column) -> Column:
            return ratios[F.pmod(ngram_hash, len(self.log_ratios))]

        def mean_log_ratio(hashes: Column) -> Column:
            def score_unigram_and_bigram(token_hash: Column, index: Column) -> Column:
                return get_log_ratio(token_hash) + get_log_ratio(
                    _bigram_hash(hashes[index], token_hash)
                )

            tail_scores = F.transform(_drop_first(hashes), score_unigram_and_bigram)
            total = F.aggregate(
                tail_scores, get_log_ratio(hashes[0]), lambda acc, x: acc + x
            )
            return F.when(
                F.size(hashes) > 0,
                total / (2 * F.size(hashes) - 1) / _FIXED_POINT_SCALE,
            ).otherwise(0.0)

        return bind(
            F.transform(_tokenize(text), lambda token: F.hash(token)), mean_log_ratio
        )


def fit_ratio_model(
    target: DataFrame, raw: DataFrame, num_buckets: int = 16_384
) -> RatioModel:
    """Fit the model on n-gram counts from the distinct texts of `target` and `raw`.

    Both multinomials are smoothed with the uniform distribution using the same weight, which is larger
    for smaller targets. Rare buckets therefore have ratios near one, and only well-supported differences
    matter. An empty target gives scores of zero, leaving the decision to the count-based rules.

    Each bucket's first occurrence is discounted so that a document does not lower its own score.
    When aggregating the counts, each task shuffles at most one row per bucket.
    """
    labelled_texts = target.select(
        text_or_empty().alias("text"), F.lit(True).alias("is_target")
    )
    labelled_texts = labelled_texts.union(raw.select(text_or_empty(), F.lit(False)))
    ngrams = _explode_ngrams(_compute_text_weights(labelled_texts), num_buckets)
    discounted_counts = [
        F.greatest(
            F.sum(F.when(has_label, F.col("weight"))) - _FIXED_POINT_SCALE, F.lit(0)
        ).alias(label)
        for label, has_label in (
            ("target", F.col("is_target")),
            ("raw", ~F.col("is_target")),
        )
    ]
    counts = checkpoint_and_clean_shuffle(
        ngrams.groupBy("bucket").agg(*discounted_counts)
    )
    totals = counts.select(
        *(F.zeroifnull(F.sum(label)).alias(label) for label in ("target", "raw"))
    ).first()

    target_freq = F.col("target") / max(totals.target, 1)
    raw_freq = F.col("raw") / max(totals.raw, 1)
    empirical_weight = totals.target / (
        totals.target + _PRIOR_COUNT * _FIXED_POINT_SCALE * num_buckets
    )
    target_prob, raw_prob = (
        empirical_weight * freq + (1 - empirical_weight) / num_buckets
        for freq in (target_freq, raw_freq)
    )
    log_ratios = dict(
        counts.select(
            "bucket",
            F.round(F.log(target_prob / raw_prob) * _FIXED_POINT_SCALE).cast("long"),
        ).collect()
    )
    return RatioModel(tuple(log_ratios.get(bucket, 0) for bucket in range(num_buckets)))


def evaluate_quality(
    docs: DataFrame, model: RatioModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each input row as the struct `document`, with its counts, score, base_failed and kept.

    - word_chars: code points in words. n_symbols: characters among #*$%&|<>.
    - n_dup_lines: lines that contain a word and duplicate an earlier line.
    - n_repeat_words: words inside any three-word window that occurs more than once.

    A null or empty text has no words and fails. Duplicate rows get the same result, and a score equal
    to the threshold passes.
    """
    text = F.col("text")
    df = docs.select(F.struct("*").alias("document"), text_or_empty().alias("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = with_computed_columns(
        df,
        words=bind(extract_words(text), _compute_word_stats),
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=bind(
            lines, lambda values: F.size(values) - F.size(F.array_distinct(values))
        ).cast("long"),
        score=model.score(text),
    ).select("document", "words.*", "n_symbols", "n_dup_lines", "score")
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    passes_rules = ~base_failed & (F.col("score") >= rules.min_score)
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_rules})


def filter_by_quality(
    docs: DataFrame,
    target: DataFrame,
    rules: QualityRules = QualityRules(),
    corpus: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged, using `corpus` plus `docs` as the raw corpus.

    `corpus` is the dataset that the target was selected from and defaults to the target itself. Pass it
    when `docs` is only a batch, so that a document in the corpus gets the same result in every batch.
    """
    corpus_texts, input_texts = (
        df.select(text_or_empty().alias("text"))
        for df in (target if corpus is None else corpus, docs)
    )
    key = F.unhex(F.md5("text")).alias("key")
    keys = corpus_texts.select(key, F.lit(True).alias("is_known")).union(
        input_texts.select(key, F.lit(False))
    )
    new_keys = Lookup(
        keys.groupBy("key")
        .agg(F.bool_or("is_known").alias("is_known"))
        .filter("NOT is_known"),
        ["key"],
    )
    raw = (
        corpus_texts
        if new_keys.is_empty
        else corpus_texts.union(
            new_keys.join_onto(input_texts.select(key, "text")).select("text")
        )
    )
    return (
        evaluate_quality(docs, fit_ratio_model(target, raw), rules)
        .filter("kept")
        .select("document.*")
    )


def _compute_text_weights(labelled_texts: DataFrame) -> DataFrame:
    """Return each distinct (text, is_target) with a `weight` of 1 / its near-duplicate count within that label.

    Only texts with a duplicate hash are shuffled. The others stay in their partitions.
    """
    keyed = labelled_texts.withColumn("key", F.xxhash64("is_target", "text"))
    sketches = checkpoint_and_clean_shuffle(
        keyed.groupBy(
            "key", "is_target", _bottom_k_sketch(F.col("text")).alias("sketch")
        ).count()
    )
    shingles = sketches.select(
        "key", "count", "is_target", F.explode("sketch").alias("shingle")
    )
    doc_freqs = shingles.groupBy("is_target", "shingle").agg(
        F.count("*").alias("holders")
    )
    shingles = Lookup(
        doc_freqs.filter(F.col("holders") > 1), ["is_target", "shingle"]
    ).join_onto(shingles, "left")

    # The median is robust to the few shingles that come from an edit or from a common passage.
    sorted_freqs = F.sort_array(F.collect_list(F.coalesce("holders", F.lit(1))))
    median = sorted_freqs[F.shiftright(F.size(sorted_freqs) - 1, 1)]
    duplicate_counts = shingles.groupBy("key").agg(
        F.max("count").alias("exact"), median.alias("near")
    )
    duplicate_counts = Lookup(
        duplicate_counts.filter(F.greatest("exact", "near") > 1), ["key"]
    )

    texts = duplicate_counts.join_onto(keyed, "left").fillna(1, ["exact", "near"])
    deduplicated = texts.filter(F.col("exact") == 1).union(
        texts.filter(F.col("exact") > 1).distinct()
    )
    return deduplicated.select(
        "text", "is_target", F.ceil(_FIXED_POINT_SCALE / F.col("near")).alias("weight")
    )


def _bottom_k_sketch(text: Column) -> Column:
    """Return the smallest distinct shingle hashes of `text`. A text shorter than a shingle counts as one shingle."""

    def hash_shingles(words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - _SHINGLE_WORDS, F.lit(0))
        )
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(F.get(words, start + offset) for offset in range(_SHINGLE_WORDS))
            ),
        )

    return F.slice(
        F.array_distinct(F.sort_array(bind(extract_words(text), hash_shingles))),
        1,
        _SKETCH_SIZE,
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _drop_first(values: Column) -> Column:
    return F.slice(values, 2, F.size(values))


def _bigram_hash(first_hash: Column, second_hash: Column) -> Column:
    return F.shiftright(first_hash, 11).bitwiseXOR(second_hash)


def _explode_ngrams(texts: DataFrame, num_buckets: int) -> DataFrame:
    """Return one row per n-gram of `text`, with its `bucket` and the other columns.

    Exploding to rows allows code generation, which higher-order array functions do not support.
    """
    other_columns = texts.drop("text").columns
    tokens = F.col("tokens")
    token_pairs = texts.withColumn("tokens", _tokenize(F.col("text"))).select(
        *other_columns,
        F.inline(F.arrays_zip(tokens, _drop_first(tokens))).alias("token", "next"),
    )
    ngram_hashes = F.array(
        F.hash("token"),
        F.when(F.isnotnull("next"), _bigram_hash(F.hash("token"), F.hash("next"))),
    )
    ngrams = token_pairs.select(
        *other_columns, F.explode(ngram_hashes).alias("ngram")
    ).dropna(subset="ngram")
    return ngrams.select(*other_columns, F.pmod("ngram", num_buckets).alias("bucket"))


def _compute_word_stats(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, sorting the candidate windows so that duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        trigram = F.concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return F.struct(
            trigram.alias("words"), F.array(start, start + 1, start + 2).alias("places")
        )

    def count_covered_words(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window["words"].isin(
                F.get(sorted_windows, index - 1)["words"],
                F.get(sorted_windows, index + 1)["words"],
            )

        positions = F.filter(sorted_windows, is_duplicate)["places"]
        return F.size(F.array_distinct(F.flatten(positions)))

    candidate_starts = bind(
        F.transform(words, lambda word: F.xxhash64(word)), _find_duplicate_hash_windows
    )
    return bind(
        F.sort_array(F.transform(candidate_starts, build_window)), count_covered_words
    )


def _find_duplicate_hash_windows(hashes: Column) -> Column:
    """Return the start positions of three-word windows whose hash occurs more than once.

    Each window's hash and position are packed into one long, which sorts much faster than its words.
    """

    def pack_sort_key(first_hash: Column, start: Column) -> Column:
        window_hash = first_hash.bitwiseXOR(
            F.shiftright(hashes[start + 1], 13)
        ).bitwiseXOR(F.shiftright(hashes[start + 2], 29))
        return F.shiftleft(window_hash, 32) + start

    def find_duplicate_positions(keys: Column) -> Column:
        indexes = F.sequence(F.lit(0), F.size(keys) - 2)
        match_indexes = F.filter(
            indexes, lambda i: F.shiftright(keys[i].bitwiseXOR(keys[i + 1]), 32) == 0
        )
        matched_keys = F.array_distinct(
            F.flatten(
                F.transform(match_indexes, lambda i: F.array(keys[i], keys[i + 1]))
            )
        )
        return F.transform(matched_keys, lambda key: F.pmod(key, 2**32).cast("int"))

    sorted_keys = F.sort_array(
        F.transform(F.slice(hashes, 1, F.size(hashes) - 2), pack_sort_key)
    )
    return F.when(
        F.size(hashes) > 3, bind(sorted_keys, find_duplicate_positions)
    ).otherwise(F.array())


def read_trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents that are labelled as good quality and not labelled as toxic."""
    labels = Inputs(spark, data_dir).table("labels")
    trusted_ids = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    return semi_join(
        read_documents(spark, data_dir).select("doc_id", "text"),
        Lookup(trusted_ids, ["doc_id"]),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using the trusted documents as the target."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    evaluated = evaluate_quality(
        docs, fit_ratio_model(read_trusted_documents(spark, data_dir), docs)
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(
        "document.doc_id", *count_columns, "base_failed", "kept", "score"
    )
