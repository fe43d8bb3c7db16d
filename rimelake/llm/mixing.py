"""Weighted source mixing by upsampling and downsampling documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.corpus import (
    checkpoint_and_clean_shuffle,
    read_documents,
    deterministic_uniform,
    text_or_empty,
    extract_words,
)
from rimelake.operators.joins import Lookup
from rimelake.operators.ranking import add_row_numbers

NUM_CANDIDATE_SEEDS = 32


def word_count() -> Column:
    return F.size(extract_words(text_or_empty())).cast("long")


def compute_source_targets(
    docs: DataFrame,
    weights: Column | Sequence[float] = (3, 1, 2),
    budget: float = 1.5,
    max_epochs: float = 2.0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per source: source, source_size, weight, target and rate (target / source_size).

    A total of `budget` times the corpus size is allocated by weight. Each target is capped at
    `max_epochs` times its source size. The excess is redistributed to the other sources by weight,
    and is left unused once all sources are capped.

    `weights` is an expression over `source`, or a list assigned round-robin to the sources in code
    point order, nulls last. `size` is the document size expression and defaults to the word count.
    A source with zero size or without a positive weight gets a target of zero.
    """
    size = word_count() if size is None else F.zeroifnull(size)
    sources = checkpoint_and_clean_shuffle(
        docs.groupBy("source").agg(F.sum(size).alias("source_size"))
    )
    if not isinstance(weights, Column):
        sources = add_row_numbers(sources, [], [F.asc_nulls_last("source")], "place")
        weights = F.get(
            F.lit([float(weight) for weight in weights]),
            ((F.col("place") - 1) % len(weights)).cast("int"),
        )
    sources = sources.select(
        "source",
        "source_size",
        F.greatest(weights.cast("double"), F.lit(0.0)).alias("weight"),
    )

    cap = F.col("source_size") * float(max_epochs)
    size_per_weight = _solve_size_per_weight(sources, cap, budget)
    target = F.when(
        F.col("weight") > 0, F.least(cap, F.col("weight") * size_per_weight)
    ).otherwise(0.0)
    return sources.withColumn("target", target).withColumn(
        "rate", F.zeroifnull(F.try_divide("target", "source_size"))
    )


def _solve_size_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Find the size per unit of weight by water-filling: increase it until no further source reaches its cap."""
    size_per_weight = 0.0
    while True:
        is_capped = cap <= F.col("weight") * size_per_weight
        total_size, capped_size, uncapped_weight = sources.select(
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_size_per_weight = (
            (budget * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else size_per_weight
        )
        if next_size_per_weight <= size_per_weight:
            return size_per_weight
        size_per_weight = next_size_per_weight


def choose_seeds(
    doc_sizes: DataFrame,
    targets: DataFrame,
    seeds: Sequence[int] = range(NUM_CANDIDATE_SEEDS),
) -> DataFrame:
    """Return `targets` for the sources in `doc_sizes` (doc_id, source, size), each with its best `seed`.

    The best seed gives the sample size closest to the target; ties go to the smallest seed.
    Independent sampling can be off by 20% when a few long documents dominate a source. A single
    aggregation computes the sample size for every seed, and the best of n seeds reduces the error
    about n-fold. The trade-off is that a document larger than the rest of its source effectively has
    its copy count rounded rather than sampled.
    """
    joined = _build_source_lookup(targets).join_onto(
        doc_sizes.select(_source_key(), "doc_id", "size")
    )

    def evaluate_seed(seed: int) -> Column:
        sampled_size = F.sum(
            _copy_count(F.col("doc_id"), F.col("rate"), F.lit(seed)) * F.col("size")
        )
        return F.struct(
            F.abs(sampled_size - F.col("target")).alias("miss"),
            F.lit(seed).alias("seed"),
        )

    return joined.groupBy(*targets.columns).agg(
        F.array_min(F.array(*map(evaluate_seed, seeds)))["seed"].alias("seed")
    )


def sample_copy_counts(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Return each input row as the struct `document`, with its source_size, target, rate and `copies`.

    A document gets floor(rate) copies, plus one with probability equal to the fractional part of the
    rate. Sampling hashes the id with `seed`, or with the per-source seed if `targets` has that column,
    so it is deterministic across reruns and task retries. Within a source, rows with the same id get
    the same count, as do rows with a null id.
    """
    source_seed = F.col("seed") if "seed" in targets.columns else F.lit(seed)
    rate_lookup = _build_source_lookup(
        targets.select(
            "source", "source_size", "target", "rate", source_seed.alias("seed")
        )
    )
    joined = rate_lookup.join_onto(
        docs.select(_source_key(), F.struct("*").alias("document"), "doc_id"), "left"
    )
    rate = F.zeroifnull("rate")
    copies = _copy_count(F.col("doc_id"), rate, F.col("seed"))
    return joined.select(
        "document", "source_size", "target", rate.alias("rate"), copies.alias("copies")
    )


def mix_sources(
    docs: DataFrame, targets: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Return the mixed corpus: each row of `docs`, unchanged, repeated according to `sample_copy_counts`.

    `targets` defaults to `compute_source_targets(docs)` with seeds from `choose_seeds`; each `seed`
    uses a disjoint set of candidate seeds. Sources missing from `targets` are dropped.
    """
    sampled = sample_copy_counts(
        docs,
        (
            _compute_default_targets(_compute_word_counts(docs), seed)
            if targets is None
            else targets
        ),
        seed,
    )
    return sampled.select(
        F.inline(F.array_repeat("document", F.col("copies").cast("int")))
    )


def _copy_count(doc_id: Column, rate: Column, seed: Column) -> Column:
    uniform = deterministic_uniform(
        F.lit("mix"), seed.cast("long"), doc_id.cast("long")
    )
    return F.floor(rate) + (uniform < rate - F.floor(rate)).cast("long")


def _source_key() -> Column:
    """Return a null-safe join key. Unlike a plain column, a struct matches when its field is null."""
    return F.struct("source").alias("key")


def _build_source_lookup(targets: DataFrame) -> Lookup:
    return Lookup(targets.select(_source_key(), "*"), ["key"])


def _compute_word_counts(docs: DataFrame) -> DataFrame:
    return checkpoint_and_clean_shuffle(
        docs.select("doc_id", "source", word_count().alias("size"))
    )


def _compute_default_targets(doc_sizes: DataFrame, seed: int = 0) -> DataFrame:
    seeds = range(seed * NUM_CANDIDATE_SEEDS, (seed + 1) * NUM_CANDIDATE_SEEDS)
    return choose_seeds(
        doc_sizes, compute_source_targets(doc_sizes, size=F.col("size")), seeds
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a 150% budget, weights 3, 1, 2 and a two-epoch cap."""
    doc_sizes = _compute_word_counts(read_documents(spark, data_dir))
    sampled_size = F.col("copies") * F.col("document.size")
    return sample_copy_counts(doc_sizes, _compute_default_targets(doc_sizes)).select(
        "document.doc_id",
        "document.size",
        "source_size",
        "target",
        sampled_size.alias("taken"),
        "document.source",
        "copies",
    )
