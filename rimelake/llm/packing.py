"""Pack documents into training sequences with balanced attention cost.

Documents are hash-partitioned into pools by id, and each pool is tokenised and packed by one task.
A pool allocates the minimum number of sequences needed for its tokens. Documents are assigned longest
first to the lowest-cost sequence with enough space. A document is split to fill the gaps only if it
fits in no sequence, so the total padding per pool is less than one sequence.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.batches import Batches, map_batches, column_to_numpy
from rimelake.llm.corpus import tokenizer_path, text_or_empty
from rimelake.llm.encoding import Encoder
from rimelake.llm.ragged import (
    to_flat_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from rimelake.sources.tables import Inputs

_TOKENIZER_FILE = "word_bpe_49k.json"
_SEQUENCES_PER_POOL = 2**32

_PIECES_SCHEMA = """doc_id long, copy long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids array<int>, ids_crc32 long"""


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings and cost model.

    A piece of n tokens costs n + attention_weight * n * n, because attention does not cross pieces.
    The default weight models a transformer of width 2048, whose layers take 24 * width**2
    operations per token and 4 * width per token pair.
    """

    capacity: int = 4096
    end_id: int = 2
    attention_weight: float = 1 / (6 * 2048)
    pool_bytes: int = 6 * 1024 * 1024

    def cost(self, num_tokens):
        return num_tokens + self.attention_weight * num_tokens * num_tokens

    def place(self, lengths: np.ndarray) -> np.ndarray:
        """Return (document, start, length, sequence, offset) per piece. Ties go to the earlier document and sequence."""
        full_counts, remainders = np.divmod(lengths, self.capacity)
        full_pieces = zip(
            np.repeat(np.arange(len(lengths)), full_counts),
            self.capacity * concat_ranges(0, full_counts),
        )
        pieces = [
            (doc_index, start, self.capacity, seq_index, 0)
            for seq_index, (doc_index, start) in enumerate(full_pieces)
        ]

        num_full_sequences = len(pieces)
        free_space = np.full(-(-remainders.sum() // self.capacity), self.capacity)
        costs = np.zeros(len(free_space))
        for doc_index in np.argsort(-remainders, kind="stable"):
            remaining = remainders[doc_index]
            while remaining:
                seq_index = np.where(free_space >= remaining, costs, np.inf).argmin()
                if free_space[seq_index] < remaining:
                    seq_index = free_space.argmax()
                piece_length = min(remaining, free_space[seq_index])
                offset = self.capacity - free_space[seq_index]
                pieces.append(
                    (
                        doc_index,
                        lengths[doc_index] - remaining,
                        piece_length,
                        num_full_sequences + seq_index,
                        offset,
                    )
                )
                free_space[seq_index] -= piece_length
                costs[seq_index] += self.cost(piece_length)
                remaining -= piece_length
        return np.array(pieces, np.int64)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per document piece, with its token `ids` and their checksum, `ids_crc32`.

    `end_id` is appended to each document's tokens, so a null or empty text yields only that id. `start`
    is the piece's position in its document and `offset` is its position in its sequence. Sequence ids
    are unique but not consecutive. The result does not depend on how the input is partitioned.

    Every input row is packed. Rows with the same id, or with a null id, share a pool and are
    distinguished by the zero-based `copy` index.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    total_bytes = texts.select(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()[
        0
    ]
    num_pools = max(math.ceil(total_bytes / config.pool_bytes), 1)
    pooled = texts.withColumn("pool", F.pmod(F.xxhash64("doc_id"), F.lit(num_pools)))
    encoder = Encoder(tokenizer_file)

    def pack_pools(batches: Batches) -> Iterator[list]:
        next_sequence_id = 0
        prev_doc_id = None
        next_copy_index = 0
        for pool in _iter_pools(batches, 2 * config.pool_bytes):
            token_ids, token_counts = encoder.encode(pool["text"])
            token_ids, doc_offsets = np.insert(
                token_ids, np.cumsum(token_counts), config.end_id
            ), lengths_to_offsets(token_counts + 1)
            doc_indexes, starts, lengths, sequence_ids, sequence_offsets = config.place(
                np.diff(doc_offsets)
            ).T

            sequence_ids = sequence_ids + max(
                next_sequence_id, pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
            )
            next_sequence_id = sequence_ids.max() + 1
            copy_indexes = []
            for doc_id in pool["doc_id"].to_pylist():
                copy_indexes.append(next_copy_index if doc_id == prev_doc_id else 0)
                prev_doc_id = doc_id
                next_copy_index = copy_indexes[-1] + 1

            piece_tokens = [
                token_ids[start : start + length]
                for start, length in zip(doc_offsets[doc_indexes] + starts, lengths)
            ]
            key_columns = [
                pool["doc_id"].take(doc_indexes),
                np.array(copy_indexes)[doc_indexes],
            ]
            layout_columns = [
                starts,
                lengths,
                np.diff(doc_offsets)[doc_indexes],
                sequence_ids,
                sequence_offsets,
            ]
            yield [
                *key_columns,
                *layout_columns,
                list_array(np.concatenate(piece_tokens), lengths_to_offsets(lengths)),
                list(map(zlib.crc32, piece_tokens)),
            ]

    # Fix the partition count, because AQE would size partitions by bytes rather than by compute cost.
    spark = docs.sparkSession
    num_partitions = min(
        num_pools,
        max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        ),
    )
    partitioned = pooled.repartitionById(
        num_partitions, (F.col("pool") % num_partitions).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("pool", "doc_id", "text"),
        pack_pools,
        _PIECES_SCHEMA,
    )


def _iter_pools(batches: Batches, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield one batch per pool, splitting a pool whenever its buffered rows reach `max_bytes`."""
    buffered = []
    current_pool_id = None
    buffered_bytes = 0
    for batch in batches:
        start = 0
        lengths = np.diff(to_flat_bytes(batch["text"])[1]) + 1
        for row, (pool_id, length) in enumerate(
            zip(column_to_numpy(batch, "pool").tolist(), lengths.tolist())
        ):
            if buffered_bytes and (
                pool_id != current_pool_id or buffered_bytes >= max_bytes
            ):
                yield pa.concat_batches([*buffered, batch.slice(start, row - start)])
                buffered, start, buffered_bytes = [], row, 0
            current_pool_id = pool_id
            buffered_bytes = buffered_bytes + length
        buffered.append(batch.slice(start))
    if buffered_bytes:
        yield pa.concat_batches(buffered)


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig(), pad_id: int = 0
) -> DataFrame:
    """Assemble the pieces from `pack_documents` into one row per training sequence.

    `input_ids` holds `n_tokens` tokens followed by padding up to the capacity. `doc_ids` and `lengths`
    list the pieces in order, which defines the attention boundaries; `cost` is the sum of their costs.
    A sequence has at most as many pieces as tokens, so group sizes are bounded.
    """
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    padding = F.array_repeat(
        F.lit(pad_id), (config.capacity - F.col("n_tokens")).cast("int")
    )
    return sequences.select(
        "sequence_id",
        F.concat(F.flatten("pieces.ids"), padding).alias("input_ids"),
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
        F.aggregate(
            "pieces.length", F.lit(0.0), lambda acc, length: acc + config.cost(length)
        ).alias("cost"),
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return padded training sequences with the layout described by `pack_for_training`."""
    return assemble_sequences(
        pack_documents(docs, tokenizer_path(_TOKENIZER_FILE, tokenizer_dir))
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack 4096-token sequences using the 49k end-of-word BPE vocabulary and return the pieces without token ids."""
    pieces = pack_documents(docs, tokenizer_path(_TOKENIZER_FILE, tokenizer_dir))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of every document piece."""
    return pack_for_training(Inputs(spark, data_dir).table("documents"))
