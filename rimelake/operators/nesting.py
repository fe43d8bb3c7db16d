"""Flatten JSON objects of unknown schema and depth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions.arrays import map_last_wins
from rimelake.functions.json_text import is_object, object_to_map
from rimelake.session import materialize

_LEVELS_PER_PASS = 3


def flatten_objects(df: DataFrame, column: str) -> DataFrame:
    """Flatten the JSON objects in `column` into maps from lowercase, dot-separated paths to leaf nodes.

    Each pass expands a few nesting levels without a shuffle, and only more deeply nested rows need
    further passes. Arrays are left intact and empty objects are dropped. If paths differ only in case,
    the last value is kept.
    """
    entries = F.col(column)
    is_nested = F.coalesce(F.exists(entries["node"], is_object), F.lit(False))

    def expand_levels(nested_df: DataFrame) -> DataFrame:
        for _ in range(_LEVELS_PER_PASS):
            nested_df = nested_df.withColumn(
                column, F.flatten(F.transform(entries, _expand_entry))
            )
        return materialize(nested_df)

    flattened_df = expand_levels(
        df.withColumn(column, F.array(_make_entry(F.lit(None).cast("string"), entries)))
    )
    shallow_df = flattened_df.filter(~is_nested)
    deep_df = flattened_df.filter(is_nested)
    while not deep_df.filter(is_nested).isEmpty():
        deep_df = expand_levels(deep_df)
        flattened_df = shallow_df.unionByName(deep_df)
    return flattened_df.withColumn(
        column, map_last_wins(F.transform(entries["name"], F.lower), entries["node"])
    )


def _make_entry(path: Column, node: Column) -> Column:
    return F.struct(path.alias("name"), node.alias("node"))


def _expand_entry(entry: Column) -> Column:
    children = F.transform(
        F.map_entries(object_to_map(entry["node"])),
        lambda child: _make_entry(
            F.concat_ws(".", entry["name"], child["key"]), child["value"]
        ),
    )
    return F.coalesce(children, F.array(entry))
