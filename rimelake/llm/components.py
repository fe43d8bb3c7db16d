"""Connected components of a document graph, using hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimelake.llm.corpus import materialize_to_parquet
from rimelake.operators.joins import Lookup


def connected_components(input_edges: DataFrame, tasks: int) -> DataFrame:
    """Given edges (doc_id, root), return one row per document with its component's minimum id as `root`.

    The root of a component has no row of its own. In each iteration, a node with several smaller
    neighbours hooks them all to the smallest, and every edge is redirected to its target's smallest
    neighbour (pointer jumping). Long paths therefore shrink geometrically, and the edge count never
    grows. No step builds an adjacency list, so components can be of any size. Each iteration is
    written by at most `tasks` tasks.
    """
    oriented = input_edges.select(
        F.greatest("doc_id", "root").alias("doc_id"),
        F.least("doc_id", "root").alias("root"),
    )
    edges = oriented.filter(F.col("doc_id") != F.col("root"))
    while True:
        edges = materialize_to_parquet(edges.distinct().coalesce(tasks))
        edges_by_node = edges.select(
            "root", F.explode(F.array("doc_id", "root")).alias("id")
        ).groupBy("id")
        node_stats = edges_by_node.agg(
            F.min("root").alias("best"), F.count("*").alias("links")
        )
        unconverged = node_stats.filter(
            (F.col("best") < F.col("id")) & (F.col("links") > 1)
        )
        pointers = Lookup(unconverged.drop("links").coalesce(tasks), ["id"])
        if pointers.is_empty:
            return edges
        hooked = pointers.join_onto(
            edges.withColumnRenamed("doc_id", "id"), "left"
        ).select(
            F.when(F.col("best") < F.col("root"), F.col("root"))
            .otherwise(F.col("id"))
            .alias("doc_id"),
            F.coalesce("best", "root").alias("id"),
        )
        edges = pointers.join_onto(hooked, "left").select(
            "doc_id", F.coalesce("best", "id").alias("root")
        )


def merge_components(
    components: DataFrame, new_edges: DataFrame, tasks: int
) -> DataFrame:
    """Merge `components` using `new_edges` between their roots. Only the new edges are iterated over."""
    merged_roots = connected_components(new_edges, tasks)
    root_mapping = Lookup(merged_roots.toDF("root", "new_root"), ["root"])
    if root_mapping.is_empty:
        return components
    return merged_roots.union(
        root_mapping.join_onto(components, "left").select(
            "doc_id", F.coalesce("new_root", "root")
        )
    )
