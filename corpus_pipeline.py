"""Convert raw documents into packed training sequences: `python corpus_pipeline.py TABLES OUTPUT`.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All stages except
the last return rows of `docs` with their columns unchanged. See the operator each stage calls for how
it handles null, empty and duplicate rows.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from rimelake.llm.corpus import read_documents, materialize_to_parquet
from rimelake.llm.exact_dedup import drop_exact_duplicates
from rimelake.llm.mixing import mix_sources
from rimelake.llm.near_dedup import drop_near_duplicates
from rimelake.llm.packing import pack_for_training, training_sequences
from rimelake.llm.quality import filter_by_quality, read_trusted_documents
from rimelake.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or dissimilar to those marked as trusted in `labels`."""
    return filter_by_quality(
        docs,
        read_trusted_documents(spark, sf_dir),
        corpus=read_documents(spark, sf_dir),
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their original id."""
    return mix_sources(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, returning one row per document chunk."""
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result in the shared directory."""
    return _apply_stages(STAGES, spark, sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> None:
    """Write the sequences that `run` packs as padded rows of token ids. `output_dir` must not exist yet."""
    training_sequences(_apply_stages(STAGES[:-1], spark, sf_dir)).write.parquet(
        output_dir
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, sf_dir: str
) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    for _, stage in stages:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the training sequences")
    args = parser.parse_args()
    write_sequences(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
