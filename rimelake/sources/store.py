"""Output tables stored as plain Parquet or JSON folders, with atomic commits.

Spark's file-based tables have no MERGE or DELETE, and overwriting in place loses data if a job fails
midway. Each write therefore goes to a new folder, and a small versioned manifest lists the current
folders of each table. Committing the next manifest atomically updates all of a job's tables and
progress markers, which makes reruns and restarts safe. Files are never deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimelake.session import new_scratch_path
from rimelake.sources.filesystem import FileSystem
from rimelake.sources.json_lines import LINE_COLUMN, from_json_lines, to_json_lines

WRITE_ID = "write_id"

# For tables that store whole files as column values: small row groups keep read batches small.
LARGE_VALUE_WRITE_OPTIONS = {"parquet.block.size": str(16 * 1024 * 1024)}

_publish_lock = threading.Lock()


class ConcurrentModificationError(RuntimeError):
    """Raised when another job has modified a table or marker that this transaction read."""


@dataclass(frozen=True)
class Table:
    """Name, DDL schema (including partition columns) and file layout of a stored table.

    The manifest tracks the `partition_by` folders. `subfolders` adds further partition levels that
    are not tracked, so they can have any cardinality. In a JSON table, `nested` names a column of
    raw JSON that is written to the files as a nested value.
    """

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    is_loaded_by_folder: bool = False
    subfolders: tuple[str, ...] = ()
    nested: str | None = None

    @property
    def folder_columns(self) -> tuple[str, ...]:
        return self.partition_by + self.subfolders


class WriteResult(list[str]):
    """The folders created by a write, plus the row `counts` observed during it."""

    def __init__(self, folders: Iterable[str], counts: Mapping[str, int]):
        super().__init__(folders)
        self.counts = dict(counts)


def parse_partition_values(folder: str) -> dict[str, str]:
    """Parse a Hive-style partition path into a mapping of column names to string values."""
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return {name: unquote(value) for name, value in pairs}


class Store:
    """A transactional store for the tables under one root folder.

    Threads can write concurrently. Separate processes can do so only where a rename fails if the
    destination exists, as on HDFS; elsewhere, only one process at a time should write to a store.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.qualify(root)
        latest_manifest_name = self.files.last_name(f"{self.root}/_manifests/*.json")
        self._version = (
            int(latest_manifest_name.removesuffix(".json"))
            if latest_manifest_name
            else 0
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the session's shared directory."""
        return cls(spark, new_scratch_path(spark))

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self._latest()[1])

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the `with` block exits without an error."""
        base_entries = self._latest()[1]
        transaction = Transaction(self, dict(base_entries))
        yield transaction
        while transaction.has_changes():
            with _publish_lock:
                version, latest_entries = self._latest()
                manifest = json.dumps(transaction.rebase(base_entries, latest_entries))
                if self.files.publish_text(self._manifest_path(version + 1), manifest):
                    return

    def compact(
        self, table: Table, min_folders: int = 2, **partition_filter: str
    ) -> None:
        """Compact each partition with at least `min_folders` folders into one folder of well-sized files.

        Tables that are loaded by folder require a `partition_filter`, which must match only partitions
        that are never loaded.
        """
        if table.is_loaded_by_folder and not partition_filter:
            raise ValueError(
                f"{table.name} is loaded folder by folder; new folders would load again."
            )
        with self.transaction() as transaction:
            folders_by_partition = defaultdict(list)
            for folder in transaction.folders(table):
                if partition_filter.items() <= parse_partition_values(folder).items():
                    folders_by_partition[folder.partition("/")[2]].append(folder)
            folders_to_compact = [
                folder
                for folders in folders_by_partition.values()
                if len(folders) >= min_folders
                for folder in folders
            ]
            if folders_to_compact:
                transaction.replace(
                    table,
                    transaction.read(table, folders_to_compact),
                    folders_to_compact,
                )

    def unused_folders(self, table: Table) -> list[str]:
        """List paths that were replaced or never committed, for cleanup by a retention policy.

        The policy must retain recent paths: a running job may still be reading them or be about to commit them.
        """
        table_path = f"{self.root}/{table.name}"
        referenced_paths = {
            f"{table_path}/{folder}" for folder in self.snapshot().folders(table)
        }
        return [
            path
            for path in self.files.glob(_partition_glob(f"{table_path}/*", table))
            if path not in referenced_paths
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:012d}.json"

    def _latest(self) -> tuple[int, dict[str, Any]]:
        version = self._version
        while self.files.exists(self._manifest_path(version + 1)):
            version += 1
        self._version = version
        return version, (
            json.loads(self.files.read_text(self._manifest_path(version)))
            if version
            else {}
        )


class Snapshot:
    """A point-in-time view of a store's tables and progress markers."""

    def __init__(self, store: Store, entries: dict[str, Any]):
        self.store = store
        self.spark = store.spark
        self._entries = entries

    def folders(self, table: Table) -> list[str]:
        """Return the table's folders, relative to the table path. Each holds one partition of one write."""
        return self._get(f"tables/{table.name}", [])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker: a small piece of job state, such as the last applied batch."""
        return self._get(f"marks/{name}", default)

    def read(self, table: Table, folders: Iterable[str] | None = None) -> DataFrame:
        """Read a table, or only the given folders. Return an empty DataFrame if the table was never written."""
        table_path = f"{self.store.root}/{table.name}"
        paths = [
            f"{table_path}/{folder}"
            for folder in (self.folders(table) if folders is None else folders)
        ]
        if not paths:
            return self.spark.createDataFrame([], table.schema).limit(0)
        reader = self.spark.read.options(basePath=table_path, **table.options)
        schema = StructType.fromDDL(table.schema)
        if not table.nested:
            return reader.load(paths, table.format, schema).drop(WRITE_ID).to(schema)
        line_schema = StructType([schema[name] for name in table.folder_columns]).add(
            LINE_COLUMN, "string"
        )
        return from_json_lines(
            reader.load(paths, "text", line_schema), schema, table.nested, table.options
        ).to(schema)

    def _get(self, key: str, default: Any) -> Any:
        return self._entries.get(key, default)


class Transaction(Snapshot):
    """A writable snapshot that can read its own uncommitted changes."""

    def __init__(self, store: Store, entries: dict[str, Any]):
        super().__init__(store, entries)
        self._relied_on: set[str] = set()
        self._changed: set[str] = set()

    def append(
        self,
        table: Table,
        df: DataFrame,
        rebalance: bool = True,
        count: Mapping[str, Column] | None = None,
    ) -> WriteResult:
        """Append `df`, matching columns by name, and count the rows that meet each named condition in `count`.

        Rebalancing coalesces small partitions into one file each and splits large ones across many
        tasks. Disable it if the rows are already grouped by partition.
        """
        table_path = f"{self.store.root}/{table.name}"
        write_dir = _new_write_dir_name()
        flags = {f"_is_{name}": condition for name, condition in (count or {}).items()}
        schema = StructType.fromDDL(
            ", ".join([table.schema, *(f"{flag} boolean" for flag in flags)])
        )
        df = df.withColumns(flags).to(schema)
        observation = Observation()
        if table.partition_by and rebalance:
            df = df.hint("rebalance", *table.folder_columns)
        if count:
            df = df.observe(
                observation, *(F.count_if(f"_is_{name}").alias(name) for name in count)
            ).drop(*flags)
        if table.nested:
            df = to_json_lines(df, table.nested, table.folder_columns)
        writer = df.write.partitionBy(*table.folder_columns).options(**table.options)
        writer.save(
            f"{table_path}/{write_dir}", "text" if table.nested else table.format
        )
        if table.nested:
            self.store.files.change_suffix(
                f"{table_path}/{write_dir}/{'*/' * len(table.folder_columns)}part-*",
                ".txt",
                ".json",
            )
        paths = self.store.files.glob(
            _partition_glob(f"{table_path}/{write_dir}", table)
        )
        folders = self._add(
            table, [path.removeprefix(f"{table_path}/") for path in paths]
        )
        return WriteResult(folders, observation.get if count else {})

    def append_records(
        self, table: Table, records: Iterable[Mapping[str, Any]]
    ) -> list[str]:
        """Append a few records, such as log entries, to an unpartitioned JSON table directly from the driver."""
        write_dir = _new_write_dir_name()
        lines = "".join(
            json.dumps(record, default=lambda timestamp: timestamp.isoformat()) + "\n"
            for record in records
        )
        self.store.files.publish_text(
            f"{self.store.root}/{table.name}/{write_dir}/records.json", lines
        )
        return self._add(table, [write_dir])

    def replace(
        self,
        table: Table,
        df: DataFrame,
        folders: Iterable[str] | None = None,
        count: Mapping[str, Column] | None = None,
    ) -> WriteResult:
        """Replace the whole table, or only the given folders, with `df`."""
        self.retire(table, self.folders(table) if folders is None else folders)
        return self.append(table, df, count=count)

    def retire(self, table: Table, folders: Iterable[str]) -> None:
        """Remove folders from the table's manifest entry without deleting their files."""
        removed_folders = set(folders)
        self._set(
            f"tables/{table.name}",
            [folder for folder in self.folders(table) if folder not in removed_folders],
        )

    def set_mark(self, name: str, value: Any) -> None:
        if self.mark(name) != value:
            self._set(f"marks/{name}", value)

    def has_changes(self) -> bool:
        return bool(self._changed)

    def rebase(
        self, base_entries: dict[str, Any], latest_entries: dict[str, Any]
    ) -> dict[str, Any]:
        """Apply the changes made since `base_entries` on top of `latest_entries`. Blind appends never conflict."""
        conflicting_keys = sorted(
            key
            for key in self._relied_on
            if base_entries.get(key) != latest_entries.get(key)
        )
        if conflicting_keys:
            raise ConcurrentModificationError(
                f"Changed by another job meanwhile: {', '.join(conflicting_keys)}"
            )
        merged_entries = dict(latest_entries)
        for key in self._changed:
            if key in self._relied_on:
                merged_entries[key] = self._entries[key]
            else:
                merged_entries[key] = (
                    latest_entries.get(key, [])
                    + self._entries[key][len(base_entries.get(key, [])) :]
                )
        return merged_entries

    def _get(self, key: str, default: Any) -> Any:
        self._relied_on.add(key)
        return super()._get(key, default)

    def _add(self, table: Table, folders: list[str]) -> list[str]:
        key = f"tables/{table.name}"
        self._set(key, self._entries.get(key, []) + folders)
        return folders

    def _set(self, key: str, value: Any) -> None:
        self._entries[key] = value
        self._changed.add(key)


def _new_write_dir_name() -> str:
    return f"{WRITE_ID}=w{uuid.uuid4().hex}"


def _partition_glob(write_path: str, table: Table) -> str:
    return "/".join([write_path, *(f"{name}=*" for name in table.partition_by)])
