"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child is scored as log(u) / weight, where u is a hash of the document ID and the
child's path, and the highest score is selected. Children are chosen in proportion to their weights,
and no score depends on a sibling. When a weight changes, documents therefore move only into or out of
the subtrees that contain it. Adding a top-level subtree moves documents only into that subtree.

Everything here is a Spark SQL expression.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimelake.llm.corpus import read_documents, deterministic_uniform, text_or_empty


@dataclass(frozen=True)
class Shard:
    number: int
    weight: float = 1.0


# Subtrees by name, such as {"east": {"rack-1": {"a": Shard(0), "b": Shard(1, weight=2)}}}.
ShardTree = Mapping[str, "Tree | Shard"]


def build_regular_tree(
    weights: Sequence[float], shards_per_rack: int = 2, racks_per_region: int = 2
) -> ShardTree:
    """Build a tree of shards 0, 1, ... with the given weights, filling racks and regions in order."""
    regions: dict = {}
    for number, weight in enumerate(weights):
        rack = number // shards_per_rack
        region = regions.setdefault(f"region-{rack // racks_per_region}", {})
        region.setdefault(f"rack-{rack}", {})[f"shard-{number}"] = Shard(number, weight)
    return regions


def select_shard(key: Column, tree: ShardTree | Shard, path: str = "") -> Column:
    """Return the shard number for `key`. Subtrees without a positive weight are never selected."""
    if isinstance(tree, Shard):
        return F.lit(tree.number)
    children = [
        (f"{path}/{name}", child)
        for name, child in sorted(tree.items())
        if _total_weight(child) > 0
    ]
    if not children:
        raise ValueError("The tree needs a shard with a positive weight.")
    scores = [
        F.struct(
            (
                F.log(deterministic_uniform(F.lit(name), key)) / _total_weight(child)
            ).alias("draw"),
            F.lit(index).alias("place"),
        )
        for index, (name, child) in enumerate(children, 1)
    ]
    child_shards = [
        select_shard(key, child, name).cast("string") for name, child in children
    ]
    # `elt` evaluates only the selected branch, but it needs string inputs.
    return F.elt(F.array_max(F.array(*scores))["place"], *child_shards).cast("int")


def _list_shards(tree: ShardTree | Shard) -> list[Shard]:
    return (
        [tree]
        if isinstance(tree, Shard)
        else [shard for child in tree.values() for shard in _list_shards(child)]
    )


def _total_weight(tree: ShardTree | Shard) -> float:
    return float(sum(max(shard.weight, 0) for shard in _list_shards(tree)))


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Add `shard` and `slot`, a zero-based row number per shard in deterministic pseudo-random order.

    To avoid sorting a whole shard in one task, the sort range is split into stripes that are numbered
    independently. Each stripe's offset comes from row counts that need only the ID column. The offset
    table is broadcast; it has about 32 rows per shuffle partition, or one per shard.

    Existing `shard` and `slot` columns are replaced. Rows with the same ID, including null, go to
    the same shard and get consecutive slots.
    """
    key = F.col("doc_id").cast("long")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_stripes = max(32 * num_partitions // len(_list_shards(tree)), 1)
    sort_key = deterministic_uniform(F.lit("slot"), key)
    sharded_df = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        select_shard(key, tree).alias("shard"),
        F.floor(sort_key * num_stripes).alias("stripe"),
    )
    preceding_window = (
        Window.partitionBy("shard")
        .orderBy("stripe")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = sharded_df.groupBy("shard", "stripe").count()
    offsets_df = counts_df.select(
        "shard",
        "stripe",
        F.zeroifnull(F.sum("count").over(preceding_window)).alias("first"),
    )
    slot = (
        F.col("first")
        + F.row_number().over(
            Window.partitionBy("shard", "stripe").orderBy(sort_key, key)
        )
        - 1
    )
    numbered_df = sharded_df.join(
        F.broadcast(offsets_df), ["shard", "stripe"], "left"
    ).withColumn("slot", slot)
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered_df.select(row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, tree: ShardTree, output_dir: str) -> None:
    """Write Parquet partitioned by shard, with each file sorted by slot. `output_dir` must not exist yet."""
    assign_shards(docs, tree).sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def shard_assignment(
    spark: SparkSession, data_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign documents to equally weighted shards, and report each one's shard after adding one more.

    With the default of eight shards, the added shard starts a third region.
    """
    content = text_or_empty().cast("binary")
    metadata_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 1).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rebalanced_shard = select_shard(
        F.col("doc_id").cast("long"), build_regular_tree([1] * (num_shards + 1))
    )
    return assign_shards(metadata_df, build_regular_tree([1] * num_shards)).withColumn(
        "grown_shard", rebalanced_shard
    )
