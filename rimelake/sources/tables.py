"""Batch and streaming readers for the input tables, each stored as one Parquet file or directory."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from rimelake.sources.filesystem import FileSystem
from rimelake.sources.schemas import INPUT_SCHEMAS

ROW_GROUP_BYTES = 128 * 1024 * 1024

# By default, a file stream may skip files that are more than a week older than the latest one.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


@dataclass(frozen=True)
class Inputs:
    """Input tables, read from `<data_dir>/<name>.parquet` unless overridden by a DataFrame in `given`."""

    spark: SparkSession
    data_dir: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)

    def replacing(self, **overrides: DataFrame) -> Inputs:
        return replace(self, given={**self.given, **overrides})

    def has(self, name: str) -> bool:
        return name in self.given or FileSystem(self.spark, self.data_dir).exists(
            self._path(name)
        )

    def table(self, name: str, spread_by: str | None = None) -> DataFrame:
        """Read a table. If its rows are expensive to process, set `spread_by` to a unique key to repartition by."""
        if name in self.given:
            return self.given[name]
        df = self.spark.read.load(
            self._path(name), format="parquet", schema=INPUT_SCHEMAS.get(name)
        )
        return self._spread(df, name, spread_by)

    def stream(
        self,
        name: str,
        spread_by: str | None = None,
        files_per_batch: int | None = None,
    ) -> DataFrame:
        """Stream a table's files, oldest first. By default, each micro-batch is sized to one row group per core."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[name]).options(
            **NO_FILE_AGE_LIMIT_OPTIONS
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self._cores * ROW_GROUP_BYTES)
        # A file stream rejects the path of a single file, but accepts a glob pattern that matches it.
        return self._spread(reader.parquet(self._path(f"{{{name}}}")), name, spread_by)

    def _spread(self, df: DataFrame, name: str, key: str | None) -> DataFrame:
        """Repartition by `key` only if there are fewer estimated row groups than cores, as a scan cannot split them."""
        if key is None:
            return df
        file_count, total_bytes = FileSystem(self.spark, self.data_dir).extent(
            self._path(name)
        )
        return (
            df.repartition(self._cores, key)
            if max(file_count, total_bytes // ROW_GROUP_BYTES) < self._cores
            else df
        )

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    def _path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"
