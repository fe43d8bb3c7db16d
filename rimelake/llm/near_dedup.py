"""Near-duplicate detection with b-bit MinHash, verified against the full shingle sets.

1. Compute LSH band keys and a packed signature for each text. Deduplicate identical shingle sets.
2. Within each band bucket, estimate Jaccard similarity from signature bit counts. Link pairs that
   could reach the threshold into candidate clusters.
3. Fetch only the candidates' texts, once per cluster rather than once per pair, and compute the exact
   Jaccard similarity of the pairs that pass the estimate.

Steps 2 and 3 both use `link_groups`, which splits large buckets and clusters without losing matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.batches import Batches, map_batches, slice_batches
from rimelake.llm.corpus import (
    checkpoint_and_clean_shuffle,
    deduplicate_by_id,
    read_documents,
    estimate_num_partitions,
    text_or_empty,
    drop_rejected_documents,
)
from rimelake.llm.linking import Matcher, PairPredicate, link_groups
from rimelake.llm.minhash import MinHash, ShingleSets
from rimelake.llm.ragged import binary_array, list_array
from rimelake.operators.joins import Lookup

# When sizing a block of texts, this many shingles count as one additional document.
_SHINGLES_PER_WEIGHT = 2000


def find_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return one row per document: doc_id, n_shingles, component_id (its component's smallest id) and kept.

    The similarity threshold is inclusive. Texts that are null or have no words never match. Null and
    duplicate ids are handled by `deduplicate_by_id`. `block_size` limits how many documents a task
    compares at a time and does not affect the result.
    """
    return _find_components(deduplicate_by_id(docs), minhash, block_size)


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged: one per connected component."""
    docs = deduplicate_by_id(docs)
    return drop_rejected_documents(docs, _find_components(docs, minhash, block_size))


def _find_components(docs: DataFrame, minhash: MinHash, block_size: int) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketches = checkpoint_and_clean_shuffle(_compute_sketches(texts, minhash))
    num_partitions = estimate_num_partitions(sketches)
    by_digest = sketches.filter(F.col("n_shingles") > 0).groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_lookup = Lookup(
        digest_stats.filter(F.col("n") > 1).drop("n").coalesce(num_partitions),
        ["digest"],
    )
    sketches = duplicate_lookup.join_onto(sketches, "left").withColumn(
        "first", F.coalesce("first", "doc_id")
    )
    representatives = sketches.filter(
        (F.col("n_shingles") > 0) & (F.col("first") == F.col("doc_id"))
    )

    candidate_edges = link_groups(
        _get_bucket_members(representatives, num_partitions),
        _estimated_jaccard_predicate(minhash),
        block_size,
    )
    endpoints = F.explode(F.array("doc_id", "root")).alias("doc_id")
    candidates = candidate_edges.select(
        F.col("root").alias("group"), endpoints
    ).distinct()
    weight = 1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT
    clusters = candidates.join(
        representatives.select("doc_id", weight.alias("weight"), "signature"), "doc_id"
    )
    verified_edges = link_groups(
        checkpoint_and_clean_shuffle(clusters.coalesce(num_partitions)),
        _exact_jaccard_predicate(texts, minhash),
        block_size,
    )

    root_lookup = Lookup(verified_edges.withColumnRenamed("doc_id", "first"), ["first"])
    component_id = F.coalesce("root", "first")
    return root_lookup.join_onto(
        sketches.select("doc_id", "n_shingles", "first"), "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = ShingleSets.of(batch["text"], minhash.shingle_words)
            min_hashes = minhash.minima_of(shingle_sets)
            packed = minhash.pack(min_hashes)
            band_keys = minhash.band_keys(min_hashes)
            row_offsets = np.arange(batch.num_rows + 1)
            signatures = binary_array(packed.ravel(), row_offsets * packed.shape[1])
            bands = list_array(band_keys.ravel(), row_offsets * band_keys.shape[1])
            yield [
                batch["doc_id"],
                shingle_sets.sizes,
                shingle_sets.digests(),
                signatures,
                bands,
            ]

    schema = "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>"
    return map_batches(texts, sketch_batches, schema)


def _get_bucket_members(sketches: DataFrame, num_partitions: int) -> DataFrame:
    """Return the members of band buckets with multiple documents, deduplicating buckets with identical members."""
    entries = sketches.select(F.explode("bands").alias("group"), "doc_id", "signature")
    buckets = entries.groupBy("group").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("doc_id")).alias("members")
    )
    candidate_buckets = (
        buckets.filter(F.col("size") > 1)
        .groupBy("size", "members")
        .agg(F.min("group").alias("group"))
    )
    members = Lookup(
        candidate_buckets.select("group").coalesce(num_partitions), ["group"]
    ).join_onto(entries, "left_semi")
    return checkpoint_and_clean_shuffle(members).withColumn("weight", F.lit(1))


def _estimated_jaccard_predicate(minhash: MinHash) -> PairPredicate:
    def build_matcher(batch: pa.RecordBatch) -> Matcher:
        signatures = minhash.unpack(batch["signature"])
        min_estimate = minhash.least_estimate
        return lambda row, candidates: candidates[
            minhash.estimate(signatures[row], signatures[candidates]) >= min_estimate
        ]

    return PairPredicate("signature", build_matcher)


def _exact_jaccard_predicate(texts: DataFrame, minhash: MinHash) -> PairPredicate:
    build_prefilter = _estimated_jaccard_predicate(minhash).matcher_for

    def build_matcher(batch: pa.RecordBatch) -> Matcher:
        prefilter = build_prefilter(batch)
        shingle_sets = ShingleSets.of(batch["text"], minhash.shingle_words)

        def verify_candidates(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = prefilter(row, candidates)
            intersection_sizes = shingle_sets.intersections(row, candidates)
            union_sizes = (
                shingle_sets.sizes[row]
                + shingle_sets.sizes[candidates]
                - intersection_sizes
            )
            return candidates[
                100 * intersection_sizes >= minhash.min_percent * union_sizes
            ]

        return verify_candidates

    return PairPredicate(
        "text", build_matcher, lambda tiles: Lookup(tiles, ["doc_id"]).join_onto(texts)
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicates(read_documents(spark, data_dir))
