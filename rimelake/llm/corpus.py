"""Shared helpers for reading and filtering documents and for truncating lineage between operator steps."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.joins import Lookup
from rimelake.session import materialize, new_scratch_path
from rimelake.sources.tables import Inputs

# In Spark, \s matches only the space character and U+0009 to U+000D.
WORD_PATTERN = r"\S+"

_NARROW_ROWS_PER_TASK = 25_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("documents", spread_by="doc_id")


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory` (default: TOKENIZER_DIR). Executors do not need the file."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def deterministic_uniform(*keys: Column) -> Column:
    """Return a pseudorandom number in the open interval (0, 1), derived from a hash of `keys`."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 12) + 0.5) / 2.0**52


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it for each element of an array."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per doc_id, since the deduplication operators use it as a unique key.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept.
    Detecting duplicates reads only the id column, and only the duplicate rows are aggregated.
    """
    docs = docs.filter(F.isnotnull("doc_id"))
    duplicate_ids = Lookup(
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id"),
        ["doc_id"],
    )
    if duplicate_ids.is_empty:
        return docs
    row = F.struct("*")
    duplicates = semi_join(docs, duplicate_ids).select(
        "doc_id", row.alias("row"), F.struct("text", F.to_json(row)).alias("by")
    )
    deduplicated = (
        duplicates.groupBy("doc_id")
        .agg(F.max_by("row", "by").alias("row"))
        .select("row.*")
    )
    return semi_join(docs, duplicate_ids, "left_anti").union(deduplicated)


def semi_join(docs: DataFrame, ids: Lookup, how: str = "left_semi") -> DataFrame:
    """Return the documents in `ids` (or not in `ids`, with "left_anti"), preserving column order."""
    return ids.join_onto(docs.select("doc_id", F.struct("*").alias("row")), how).select(
        "row.*"
    )


def drop_rejected_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents whose `kept` flag is false. Texts are not shuffled as long as few ids are rejected."""
    return semi_join(
        docs,
        Lookup(decisions.filter(~F.col("kept")).select("doc_id"), ["doc_id"]),
        "left_anti",
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate a partition count from the row count, assuming narrow rows. More would only produce small files."""
    return 1 + df.count() // _NARROW_ROWS_PER_TASK


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and immediately delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet to the shared directory and read it back.

    Unlike a checkpoint, this gives the planner accurate size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
