"""Upserts on stored tables, with a cost proportional to the change set rather than the table size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimelake.session import materialize
from rimelake.sources.store import Snapshot, Table, Transaction, parse_partition_values

# Minimum number of folders before a keyed table is compacted automatically.
_COMPACTION_THRESHOLD = 8


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, for changes that cannot be limited to specific partitions.

    Upserts are append-only. Reads apply `combine`, which must reduce rows to one per key regardless of
    input order. The table is compacted once the appended rows reach the row count of the last
    compaction, so the amortized cost of an upsert is proportional to its size.
    """

    table: Table
    combine: Callable[[DataFrame], DataFrame]

    def read(self, snapshot: Snapshot) -> DataFrame:
        df = snapshot.read(self.table)
        return (
            self.combine(df).select(*df.columns)
            if len(snapshot.folders(self.table)) > 1
            else df
        )

    def upsert(self, transaction: Transaction, changes: DataFrame) -> int:
        """Append `changes`, which must have one row per key, and return the number of rows appended."""
        appended_count = transaction.append(
            self.table, changes, count={"row": F.lit(True)}
        ).counts["row"]
        compacted_count, uncompacted_count = transaction.mark(self._sizes, [0, 0])
        transaction.set_mark(
            self._sizes, [compacted_count, uncompacted_count + appended_count]
        )
        if uncompacted_count + appended_count >= compacted_count:
            self.compact(transaction, _COMPACTION_THRESHOLD)
        return appended_count

    def compact(self, transaction: Transaction, min_folders: int = 2) -> None:
        if len(transaction.folders(self.table)) >= min_folders:
            write_result = transaction.replace(
                self.table, self.read(transaction), count={"row": F.lit(True)}
            )
            transaction.set_mark(self._sizes, [write_result.counts["row"], 0])

    @property
    def _sizes(self) -> str:
        return f"rows/{self.table.name}"


def get_affected_folders(
    transaction: Transaction, table: Table, changes: DataFrame
) -> list[str]:
    """Return the existing folders of the partitions affected by `changes`."""
    folders = transaction.folders(table)
    if not folders:
        return []
    (partition_column,) = table.partition_by
    affected_partitions = set(
        changes.select(F.collect_set(F.col(partition_column).cast("string"))).first()[0]
    )
    return [
        folder
        for folder in folders
        if parse_partition_values(folder)[partition_column] in affected_partitions
    ]


def merge_into(
    transaction: Transaction,
    table: Table,
    changes: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Overwrite the affected partitions with `merge_fn(target_df, changes)` and return the materialized changes."""
    changes = materialize(changes)
    folders = get_affected_folders(transaction, table, changes)
    transaction.replace(
        table, merge_fn(transaction.read(table, folders), changes), folders
    )
    return changes


def upsert(
    target_df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    insert_only: Sequence[str] = (),
    only_if: Mapping[str, str] | None = None,
) -> DataFrame:
    """Update the target rows that match `changes` on non-null `keys`, and insert the unmatched changes.

    Only columns present in `changes` are overwritten, including with nulls. Columns in `insert_only`
    are set on insert and never updated. `only_if` maps a column to a boolean column of `changes`
    that controls whether it is set for that row. Keys must be unique on both sides.
    """
    only_if = only_if or {}
    old_df = target_df.withColumn("_present", F.lit(True)).alias("old")
    new_df = changes.withColumn("_present", F.lit(True)).alias("new")
    change_columns = set(changes.columns)

    def build_merge_expr(column: str) -> str:
        if column in keys:
            return column
        if column not in change_columns:
            return f"old.{column}"
        condition = (
            "old._present IS NULL"
            if column in insert_only
            else f"new.{only_if.get(column, '_present')}"
        )
        return f"if({condition}, new.{column}, old.{column}) AS {column}"

    return old_df.join(new_df, list(keys), "full_outer").selectExpr(
        *map(build_merge_expr, target_df.columns)
    )
