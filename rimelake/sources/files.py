"""Read landed files as (path, modified_at, content) rows and parse them individually on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

import rimelake
from rimelake.session import limit_arrow_batch_bytes
from rimelake.sources.filesystem import FileSystem
from rimelake.sources.tables import NO_FILE_AGE_LIMIT_OPTIONS

# Pickle reader functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(rimelake)

# Approximate size of the Arrow batches sent to and from the JVM, which bounds Python worker memory.
_BATCH_BYTES = 4 * 1024 * 1024

_SCHEME_AND_HOST_PATTERN = "^[^/]*(//[^/]*)?+"


def read_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the files under `root`, with relative paths and UTC modification times.

    Spark skips empty files and names starting with '_'. These are listed separately and returned
    with empty content, so that jobs report them instead of silently dropping them. Names starting
    with '.' are uploads in progress and are ignored.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    if skipped_files := list(FileSystem(spark, root).passed_over(root)):
        skipped_df = spark.createDataFrame(
            skipped_files, "path string, milliseconds bigint"
        )
        files_df = files_df.union(
            skipped_df.select(
                "path", F.timestamp_millis("milliseconds"), F.lit(0), F.lit(b"")
            )
        )
    return _to_landed_files(files_df, root)


def stream_folder(
    spark: SparkSession,
    root: str,
    files_per_batch: int,
    below: str = "",
    skip: str | None = None,
) -> DataFrame:
    """Stream the files under `root` that are visible to Spark, oldest first, with no file age limit.

    `below` selects subdirectories to include, and `skip` excludes subdirectories without reading them.
    Both are paths relative to `root`, in which * matches any single path segment.
    """
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": files_per_batch,
        **NO_FILE_AGE_LIMIT_OPTIONS,
    }
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files_df = spark.readStream.load(f"{root}/{below}", "binaryFile", schema, **options)
    if skip:
        root_depth = _resolve_root_path(spark, root).count("/")
        skip_pattern = rf"{_SCHEME_AND_HOST_PATTERN}(/[^/]+){{{root_depth}}}/{skip.replace('*', '[^/]+')}/"
        files_df = files_df.where(~F.col("_metadata.file_path").rlike(skip_pattern))
    return _to_landed_files(files_df, root)


def _resolve_root_path(spark: SparkSession, root: str) -> str:
    return urlparse(FileSystem(spark, root).qualify(root)).path.rstrip("/")


def _to_landed_files(files_df: DataFrame, root: str) -> DataFrame:
    utc_time_sql = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '0.001' SECOND * unix_millis(modificationTime)"
    relative_path = F.regexp_replace(
        "path",
        rf"{_SCHEME_AND_HOST_PATTERN}\Q{_resolve_root_path(files_df.sparkSession, root)}\E/",
        "",
    )
    return files_df.select(
        relative_path.alias("path"),
        F.expr(utc_time_sql).alias("modified_at"),
        "content",
    )


def map_files(
    files_df: DataFrame,
    reader: Callable[..., dict],
    result_schema: str,
    reader_args: Sequence[Column] = (),
) -> DataFrame:
    """Replace each file's `content` with the fields returned by `reader(content, *reader_args)`."""
    return flat_map_files(
        files_df, lambda *args: [reader(*args)], result_schema, reader_args
    )


def flat_map_files(
    files_df: DataFrame,
    reader: Callable[..., Iterable[dict]],
    result_schema: str,
    reader_args: Sequence[Column] = (),
) -> DataFrame:
    """Like `map_files`, but `reader` yields any number of rows per file, which are emitted incrementally.

    This is the only place where warehouse jobs use Python workers, for formats Spark cannot read natively.
    The session's Arrow batch size is capped, as Spark would otherwise send thousands of whole files at once.
    """
    limit_arrow_batch_bytes(files_df.sparkSession, _BATCH_BYTES)
    passthrough_fields = files_df.drop("content").schema
    result_fields = StructType.fromDDL(result_schema)
    result_type = to_arrow_type(result_fields)
    content_index = len(passthrough_fields)
    output_names = [*passthrough_fields.names, *result_fields.names]

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[dict]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            column.take(source_indices) for column in batch.columns[:content_index]
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + pa.array(rows, result_type).flatten(), output_names
        )

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices = []
            buffered_rows = []
            buffered_bytes = 0
            contents = (content.as_py() for content in batch.column(content_index))
            arg_values = (
                column.to_pylist() for column in batch.columns[content_index + 1 :]
            )
            for source_index, args in enumerate(zip(contents, *arg_values)):
                buffered_bytes += len(args[0])
                for row in reader(*args):
                    source_indices.append(source_index)
                    buffered_rows.append(row)
                    buffered_bytes += _total_text_length(row.values())
                    if buffered_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, source_indices, buffered_rows)
                        source_indices = []
                        buffered_rows = []
                        buffered_bytes = 0
            if buffered_rows:
                yield build_output_batch(batch, source_indices, buffered_rows)

    arg_columns = [
        arg.alias(f"_argument_{index}") for index, arg in enumerate(reader_args)
    ]
    return files_df.select(
        *passthrough_fields.names, "content", *arg_columns
    ).mapInArrow(read_batches, StructType([*passthrough_fields, *result_fields]))


def _total_text_length(values: Iterable[object]) -> int:
    """Sum the lengths of all strings, including nested ones. The total can be many times the source file size."""
    length = 0
    for value in values:
        if isinstance(value, str):
            length += len(value)
        elif isinstance(value, (list, tuple)):
            length += _total_text_length(value)
    return length
