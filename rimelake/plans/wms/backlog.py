"""Order and batch pending files for conversion. Snapshots are large, so a batch holds only a few."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.joins import Lookup
from rimelake.operators.ranking import add_row_numbers, add_exclusive_prefix_sum
from rimelake.plans.wms.conversion import PROCESSED_FILES, convert_files
from rimelake.sources.store import Store
from rimelake.sources.tables import Inputs

REGULAR, SNAPSHOT = "regular", "snapshot"

# Maximum number of files per batch for each file class.
BATCH_LIMITS = {REGULAR: 10_000, SNAPSHOT: 5}

# Per-core limits for size-based batches, large enough to amortise the fixed overhead of a batch.
FILES_PER_CORE = 10_000
BYTES_PER_CORE = 64 * 1024 * 1024

OLDEST_FIRST = ["modified_at", "path"]


def assign_batches_by_class(
    files: DataFrame, limits: Mapping[str, int] = BATCH_LIMITS
) -> DataFrame:
    """Add each file's class, its queue position within that class, and its batch number (`round_no`).

    A plain sort with a limit would shuffle every task's 10,000 oldest files to a single task, which
    can be most of a large backlog. Assigning row numbers keeps the work distributed.
    """
    file_class = F.when(F.col("path").rlike("(?i)snapshot"), SNAPSHOT).otherwise(
        REGULAR
    )
    queued = add_row_numbers(
        files.withColumn("file_class", file_class),
        ["file_class"],
        OLDEST_FIRST,
        "queue_pos",
    )
    limit = F.when(F.col("file_class") == SNAPSHOT, limits[SNAPSHOT]).otherwise(
        limits[REGULAR]
    )
    return queued.withColumn("round_no", F.ceil(F.col("queue_pos") / limit))


def assign_batches_by_size(
    files: DataFrame, max_files: int, max_bytes: int
) -> DataFrame:
    """Return each file's path and batch number (`round_no`), filling batches oldest first regardless of class.

    Every file counts as at least `max_bytes / max_files` bytes, which caps a batch at `max_files`.
    Only the last file of a batch can push it over `max_bytes`.
    """
    weight = F.greatest(F.length("content"), F.lit(math.ceil(max_bytes / max_files)))
    queued = add_exclusive_prefix_sum(
        files.select(*OLDEST_FIRST, weight.alias("weight")),
        OLDEST_FIRST,
        "weight",
        "ahead",
    )
    return queued.select(
        "path", (F.floor(F.col("ahead") / max_bytes) + 1).alias("round_no")
    )


def get_next_batch(
    files: DataFrame, limits: Mapping[str, int] = BATCH_LIMITS
) -> DataFrame:
    """Return the oldest files of each class, up to the limit for that class."""
    first_batch = assign_batches_by_class(files.select(*OLDEST_FIRST), limits).filter(
        F.col("round_no") == 1
    )
    return first_batch.select("path", "file_class", "modified_at", "queue_pos")


def plan_backlog(
    files: DataFrame, limits: Mapping[str, int] = BATCH_LIMITS
) -> DataFrame:
    """Summarise the batches needed to process all pending files."""
    queued = assign_batches_by_class(
        files.select(*OLDEST_FIRST, F.length("content").alias("bytes")), limits
    )
    is_snapshot = F.col("file_class") == SNAPSHOT
    return queued.groupBy("round_no").agg(
        F.count_if(~is_snapshot).alias("regular_files"),
        F.count_if(is_snapshot).alias("snapshot_files"),
        F.sum("bytes").alias("raw_bytes"),
        F.min("modified_at").alias("oldest"),
        F.max("modified_at").alias("newest"),
    )


def convert_next_batch(
    store: Store,
    files: DataFrame,
    limits: Mapping[str, int] = BATCH_LIMITS,
    run_id: str | None = None,
) -> bool:
    """Convert the next batch of unprocessed files. Return False if none were pending."""
    pending = files.select(*OLDEST_FIRST).join(
        store.read(PROCESSED_FILES).select("path"), "path", "left_anti"
    )
    batch = Lookup(get_next_batch(pending, limits).select("path"), ["path"])
    if not batch.is_empty:
        convert_files(store, batch.join_onto(files, "left_semi"), run_id=run_id)
    return not batch.is_empty


def iter_file_batches(
    files: DataFrame, limits: Mapping[str, int] | None = None
) -> Iterator[DataFrame]:
    """Yield `files` in batches, oldest first, sized by the per-class `limits` if given or else by core count.

    Files of similar age often share a partition, so each batch is repartitioned across the cores.
    """
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    if limits:
        queued = assign_batches_by_class(files.select(*OLDEST_FIRST), limits)
    else:
        queued = assign_batches_by_size(
            files, num_cores * FILES_PER_CORE, num_cores * BYTES_PER_CORE
        )
    for (round_no,) in sorted(queued.select("round_no").distinct().collect()):
        paths = Lookup(
            queued.filter(F.col("round_no") == round_no).select("path"), ["path"]
        )
        yield paths.join_onto(files, "left_semi").repartition(num_cores, "path")


def xml_oldest_first_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next files to convert: the 10,000 oldest regular files and the 5 oldest snapshots."""
    return get_next_batch(Inputs(spark, data_dir).table("xml_files"))


def xml_backlog_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches needed to process the landed files, with the size and modification time range of each."""
    return plan_backlog(Inputs(spark, data_dir).table("xml_files"))
