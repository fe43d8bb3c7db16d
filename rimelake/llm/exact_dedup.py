"""Exact deduplication using content-defined chunking.

Texts are split at boundaries determined by their content. Each distinct chunk gets an identifier
that is verified against its bytes, and a document's recipe is the ordered list of its chunk
identifiers. Two texts are equal if and only if their recipes are. Only bounded-size chunks are
shuffled, once and after map-side deduplication; a long document is never shuffled whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.batches import Batches, map_batches, slice_batches
from rimelake.llm.corpus import (
    checkpoint_and_clean_shuffle,
    deduplicate_by_id,
    read_documents,
    text_or_empty,
    drop_rejected_documents,
)
from rimelake.llm.ragged import (
    binary_array,
    to_flat_bytes,
    hash_ngrams,
    lower_ascii,
    find_sequence_indexes,
    concat_ranges,
)
from rimelake.operators.joins import Lookup

_WINDOW_SIZE = 8
_BLOCK_SIZE = 64 * 1024


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, average and maximum chunk sizes in bytes, and the chunk fingerprint width in bits."""

    least: int = 256
    average: int = 2048
    most: int = 16_384
    fingerprint_bits: int = 64

    def cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk offsets and each chunk's text index. An empty text yields one empty chunk."""
        threshold = np.uint64((2**64 - 1) // self.average)
        block_starts = range(0, len(data) + 1, _BLOCK_SIZE)
        block_hashes = (
            (
                start,
                hash_ngrams(
                    data[start : start + _BLOCK_SIZE + _WINDOW_SIZE - 1], _WINDOW_SIZE
                ),
            )
            for start in block_starts
        )
        boundaries = np.concatenate(
            [
                start + np.flatnonzero(hashes <= threshold)
                for start, hashes in block_hashes
            ]
        )
        boundaries = boundaries[
            boundaries + _WINDOW_SIZE
            <= offsets[find_sequence_indexes(offsets, boundaries) + 1]
        ]
        previous = np.maximum(
            np.concatenate(([0], boundaries))[:-1],
            offsets[find_sequence_indexes(offsets, boundaries)],
        )
        boundaries = boundaries[boundaries - previous >= self.least]

        starts = np.concatenate((offsets[:-1], boundaries))
        order = np.argsort(starts, kind="stable")
        starts = starts[order]
        text_indexes = np.concatenate(
            (np.arange(len(offsets) - 1), find_sequence_indexes(offsets, boundaries))
        )[order]
        chunk_counts = np.maximum(-(-np.diff(starts, append=len(data)) // self.most), 1)
        return np.append(
            np.repeat(starts, chunk_counts)
            + self.most * concat_ranges(0, chunk_counts),
            len(data),
        ), np.repeat(text_indexes, chunk_counts)


def build_chunk_recipes(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return doc_id, recipe and text_sha256 for each text, after ASCII lowercasing. Ids must be unique.

    A chunk identifier is a (fingerprint, variant) pair. Chunks that share a fingerprint are compared
    byte by byte, and hash collisions are resolved by giving each distinct chunk a variant number.
    """
    chunks = _chunk_documents(docs, config)
    distinct_chunks = chunks.groupBy("fingerprint").agg(
        F.sort_array(F.collect_set("chunk")).alias("contents")
    )
    collisions = distinct_chunks.filter(F.size("contents") > 1).select(
        F.posexplode("contents").alias("variant", "chunk")
    )
    chunks_with_variants = Lookup(
        checkpoint_and_clean_shuffle(collisions), ["chunk"]
    ).join_onto(chunks, "left")
    recipe_entry = F.struct(
        "position",
        F.struct("fingerprint", F.zeroifnull("variant").alias("variant")).alias(
            "identifier"
        ),
    )
    return chunks_with_variants.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(recipe_entry))["identifier"].alias("recipe"),
        F.max("text_sha256").alias("text_sha256"),
    )


def _chunk_documents(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return one row per chunk. Only a document's first chunk has the digest of the full text."""

    def chunk_batches(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text"):
            data, offsets = to_flat_bytes(batch["text"])
            data = lower_ascii(data)
            chunk_offsets, text_indexes = config.cut(data, offsets)
            positions = concat_ranges(0, np.bincount(text_indexes))
            digests = pa.array(
                [
                    hashlib.sha256(data[start:stop]).hexdigest()
                    for start, stop in pairwise(offsets)
                ]
            )
            masked_digests = digests.take(pa.array(text_indexes, mask=positions > 0))
            yield [
                batch["doc_id"].take(text_indexes),
                positions,
                binary_array(data, chunk_offsets),
                masked_digests,
            ]

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    chunks = map_batches(
        texts,
        chunk_batches,
        "doc_id long, position int, chunk binary, text_sha256 string",
    )
    return chunks.withColumn(
        "fingerprint", F.shiftright(F.xxhash64("chunk"), 64 - config.fingerprint_bits)
    )


def find_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return one row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The
    largest id in each duplicate group is kept. Null and duplicate ids are handled by `deduplicate_by_id`.
    """
    return _compare_recipes(deduplicate_by_id(docs), config)


def drop_exact_duplicates(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the unmodified input rows that `find_exact_duplicates` marks as kept."""
    docs = deduplicate_by_id(docs)
    return drop_rejected_documents(docs, _compare_recipes(docs, config))


def _compare_recipes(docs: DataFrame, config: ChunkingConfig) -> DataFrame:
    recipes = checkpoint_and_clean_shuffle(build_chunk_recipes(docs, config))
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    keep_id = F.coalesce("keep_id", "doc_id")
    return (
        Lookup(groups.filter(F.col("group_size") > 1), ["recipe"])
        .join_onto(recipes, "left")
        .select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (keep_id == F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document that is kept from its exact-duplicate group."""
    return find_exact_duplicates(read_documents(spark, data_dir))
