"""Per-document token counts using a byte-level BPE vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.llm.batches import Batches, map_batches, slice_batches
from rimelake.llm.bpe import TokenCounter
from rimelake.llm.corpus import read_documents, tokenizer_path, text_or_empty

# BPE merges run once per distinct pre-token in a slice, so larger slices mean less work and more memory.
_SLICE_BYTES = 4 * 1024 * 1024


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return doc_id, n_bytes and n_tokens for each input row, without a shuffle.

    The counts match those of the `tokenizers` library without added special tokens, truncation or
    padding. Null or empty text has zero tokens. IDs are passed through, so they may be null or duplicated.
    Invalid UTF-8 bytes are counted as U+FFFD.
    """
    counter = TokenCounter(tokenizer_file)

    def count_batch_tokens(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            yield [
                batch["doc_id"],
                pc.binary_length(batch["text"]),
                counter.count(batch["text"]),
            ]

    texts_df = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    return map_batches(
        texts_df, count_batch_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, limit: int = 512
) -> DataFrame:
    """Count each document's tokens with the 50k byte-level vocabulary and flag documents over `limit`."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json")
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
