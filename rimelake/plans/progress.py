"""Track processed input so that subsequent runs load only new data."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame

from rimelake.operators.joins import Lookup
from rimelake.sources.store import Snapshot, Table, Transaction, parse_partition_values

DAY_PARTITION_COLUMNS = ("year", "month", "day")


def filter_new_rows(
    transaction: Transaction, tracking_table: Table, df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose unique `key` is not yet in `tracking_table`.

    Only keys are compared. If the incoming keys can be broadcast, the table is scanned without a shuffle.
    If the new keys can be broadcast, the input rows, which may contain entire files, are not shuffled.
    """
    if not transaction.folders(tracking_table):
        return df
    incoming_keys = Lookup(df.select(key), [key])
    existing_keys_df = transaction.read(tracking_table).select(key)
    if incoming_keys.is_small:
        existing_keys_df = incoming_keys.join_onto(existing_keys_df, "left_semi")
    return Lookup(
        incoming_keys.rows.join(existing_keys_df, key, "left_anti"), [key]
    ).join_onto(df, "left_semi")


class IncrementalCursor:
    """Track which `source` folders in a snapshot have not yet been consumed by `target`.

    The consumer reads all folders in order, so the checkpoint only needs the folder count and the last
    folder. Its size stays constant as history grows.
    """

    def __init__(self, snapshot: Snapshot, source: Table, target: Table):
        self._snapshot, self._source = snapshot, source
        self._folders = snapshot.folders(source)
        self._mark = f"taken/{source.name}/{target.name}"
        self._end = [len(self._folders), self._folders[-1:]]
        self.is_empty = snapshot.mark(self._mark, [0, []]) == self._end

    def take(self, transaction: Transaction) -> tuple[DataFrame, bool]:
        """Advance the checkpoint and return (new rows, False).

        If a consumed folder was removed from the source, return (all rows, True) for a full refresh.
        """
        consumed_count, last_consumed = transaction.mark(self._mark, [0, []])
        transaction.set_mark(self._mark, self._end)
        is_full_refresh = (
            self._folders[consumed_count - 1 : consumed_count] != last_consumed
        )
        return (
            self._snapshot.read(
                self._source, self._folders[0 if is_full_refresh else consumed_count :]
            ),
            is_full_refresh,
        )


def folder_day(folder: str) -> date:
    partition_values = parse_partition_values(folder)
    return date(*(int(partition_values[name]) for name in DAY_PARTITION_COLUMNS))


def get_loaded_folders(snapshot: Snapshot, target: Table) -> list[str]:
    """Return the source folders already loaded into `target`."""
    return snapshot.mark(f"loaded/{target.name}", [])


def set_loaded_folders(
    transaction: Transaction, target: Table, folders: Sequence[str]
) -> None:
    transaction.set_mark(f"loaded/{target.name}", list(folders))


def get_pending_folders(
    transaction: Transaction,
    source: Table,
    target: Table,
    days: Collection[date] | None,
) -> list[str]:
    """Return the date partition folders of `source` not yet loaded into `target`. Published folders are immutable.

    The source is listed outside the transaction, so its writer can keep appending concurrently.
    """
    loaded_folders = set(get_loaded_folders(transaction, target))
    source_folders = transaction.store.snapshot().folders(source)
    return [
        folder
        for folder in source_folders
        if folder not in loaded_folders and (days is None or folder_day(folder) in days)
    ]


def mark_loaded(
    transaction: Transaction, target: Table, folders: Sequence[str]
) -> None:
    set_loaded_folders(
        transaction, target, [*get_loaded_folders(transaction, target), *folders]
    )


def retire_loaded_folders(
    transaction: Transaction, source: Table, target: Table, cutoff_date: date
) -> None:
    """Retire and stop tracking the `source` folders that are loaded into `target` and dated before `cutoff_date`."""
    loaded_folders = get_loaded_folders(transaction, target)
    transaction.retire(
        source,
        [folder for folder in loaded_folders if folder_day(folder) < cutoff_date],
    )
    set_loaded_folders(
        transaction,
        target,
        [folder for folder in loaded_folders if folder_day(folder) >= cutoff_date],
    )
