"""SparkSession setup, the shared scratch directory, and checkpointing and caching helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# On a local disk, creating a file costs more than writing its data, while listing and opening files
# are nearly free. These settings keep small writes parallel across all cores, list directories without
# a Spark job, and pack small files into tasks by size rather than by file count.
_LOCAL_MODE_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
    "spark.sql.files.openCostInBytes": "16k",
}

_checkpoint_lock = threading.Lock()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for the jobs. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("rimelake").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _tune_for_local_mode(spark)
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _tune_for_local_mode(spark: SparkSession) -> None:
    """Apply file I/O defaults in local mode without overriding user settings.

    Also disable Hadoop's local checksum files, since Parquet and gzip have their own checksums.
    """
    if is_local_mode(spark):
        for key, value in _LOCAL_MODE_CONFIG.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
        sc = spark.sparkContext
        local_fs = sc._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
            sc._jsc.hadoopConfiguration()
        )
        local_fs.setWriteChecksum(False)


def limit_arrow_batch_bytes(spark: SparkSession, max_bytes: int) -> None:
    """Limit Arrow batches to `max_bytes` for the rest of the session, unless a limit is already configured."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, max_bytes)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting. It gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _checkpoint_lock:
        current_dir = sc.getCheckpointDir() or ""
        if configured_dir and not current_dir.rpartition("/")[0].endswith(
            urlparse(configured_dir).path.rstrip("/") or configured_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not is_local_mode(spark):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR} to a folder that all executors share."
                )
            sc.setCheckpointDir(_create_temp_dir())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _create_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="rimelake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory so that it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(
    df: DataFrame, storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache `df` for the duration of a `with` block. Lost partitions are recomputed from their lineage."""
    df.persist(storage_level)
    try:
        yield df
    finally:
        df.unpersist()
