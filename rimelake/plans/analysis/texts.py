"""Word counts and string operations on part names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.text import (
    characters,
    every_second_character,
    non_empty_lines,
    unicode_upper,
    split_words,
)
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

WORD_COUNTS = Table("word_counts", "word string, occurrences bigint")


def count_words(df: DataFrame, column: str) -> DataFrame:
    """Count word occurrences in the non-empty lines of a text column, without normalizing the words."""
    lines_df = df.select(F.explode(non_empty_lines(F.col(column))).alias("line"))
    words_df = lines_df.select(F.explode(split_words(F.col("line"))).alias("word"))
    return words_df.groupBy("word").agg(F.count("*").alias("occurrences"))


def store_word_counts(store: Store, path: str) -> None:
    """Overwrite the word count table with counts from plain text files, which may be compressed."""
    with store.transaction() as transaction:
        transaction.replace(
            WORD_COUNTS, count_words(store.spark.read.text(path), "value")
        )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across all documents."""
    return count_words(
        Inputs(spark, data_dir).table("documents", spread_by="doc_id"), "text"
    )


def part_name_text_ops(
    spark: SparkSession, data_dir: str, search_term: str = "red"
) -> DataFrame:
    """Apply uppercasing, reversal, slicing, substring search and tokenization to each part name."""
    part_name = F.col("p_name")
    return (
        Inputs(spark, data_dir)
        .table("part")
        .select(
            "p_partkey",
            unicode_upper(part_name).alias("upper_name"),
            F.reverse(part_name).alias("reversed_name"),
            (F.reverse(part_name) == part_name).alias("is_palindrome"),
            every_second_character(part_name).alias("every_second"),
            (F.instr(part_name, search_term) - 1).alias("find_pos"),
            part_name.contains(search_term).alias("has_match"),
            split_words(part_name).alias("words"),
            characters(unicode_upper(part_name)).alias("letters"),
        )
    )
