from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rimelake.plans.job_log import INSERT, JOB_LOG, logged_job
from rimelake.session import (
    CHECKPOINT_DIR,
    materialize,
    new_scratch_path,
    get_shared_dir,
)
from rimelake.sources.store import (
    ConcurrentModificationError,
    Store,
    Table,
    parse_partition_values,
)
from tests.support.tables import collect_sorted_values

PARTITIONED_TABLE = Table(
    "days", "day date, n bigint, note string", partition_by=("day",)
)
UNPARTITIONED_TABLE = Table("plain", "n bigint")


def create_range_df(spark, start, end, day=date(2023, 11, 6)):
    return spark.range(start, end, numPartitions=1).select(
        F.col("id").alias("n"), F.lit(day).alias("day")
    )


def append(store, table, df):
    with store.transaction() as transaction:
        transaction.append(table, df)


def test_unwritten_table_is_empty_with_declared_schema(store):
    assert store.read(PARTITIONED_TABLE).dtypes == [
        ("day", "date"),
        ("n", "bigint"),
        ("note", "string"),
    ]
    assert store.read(PARTITIONED_TABLE).count() == 0


def test_store_init_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Store(session, str(tmp_path))
    assert session.conf.getAll == original_conf


def test_append_counts_matching_rows_during_write(spark, store):
    with store.transaction() as transaction:
        for df, odd_count in [
            (create_range_df(spark, 0, 5), 2),
            (create_range_df(spark, 0, 5).limit(0), 0),
            (create_range_df(spark, 3, 3), 0),
        ]:
            assert transaction.append(
                PARTITIONED_TABLE, df, count={"odd": F.col("n") % 2 == 1}
            ).counts == {"odd": odd_count}


def test_partition_overwrite_preserves_other_partitions_and_snapshot_isolation(
    spark, store
):
    append(
        store,
        PARTITIONED_TABLE,
        create_range_df(spark, 0, 2).union(
            create_range_df(spark, 2, 3, date(2023, 11, 7))
        ),
    )
    snapshot_df = store.read(PARTITIONED_TABLE)
    with store.transaction() as transaction:
        replaced_folders = [
            folder
            for folder in transaction.folders(PARTITIONED_TABLE)
            if parse_partition_values(folder)["day"] == "2023-11-06"
        ]
        transaction.replace(
            PARTITIONED_TABLE, create_range_df(spark, 5, 6), replaced_folders
        )

    assert collect_sorted_values(
        Store(spark, store.root).read(PARTITIONED_TABLE), "n"
    ) == [2, 5]
    assert collect_sorted_values(snapshot_df, "n") == [0, 1, 2]
    assert store.unused_folders(PARTITIONED_TABLE) == [
        f"{store.root}/days/{replaced_folders[0]}"
    ]


def test_failed_job_rolls_back_and_logs_error(spark, store):
    append(store, UNPARTITIONED_TABLE, create_range_df(spark, 0, 1))
    with pytest.raises(PySparkException), logged_job(store, "JOB", "run") as job:
        job.transaction.replace(UNPARTITIONED_TABLE, create_range_df(spark, 7, 9))
        job.transaction.set_mark("progress", 1)
        job.log("Inserted", INSERT, UNPARTITIONED_TABLE, 2)
        job.transaction.append(
            PARTITIONED_TABLE,
            create_range_df(spark, 0, 1).withColumn("note", F.raise_error("disk full")),
        )

    assert collect_sorted_values(store.read(UNPARTITIONED_TABLE), "n") == [0]
    assert store.snapshot().mark("progress") is None
    log_entries = collect_sorted_values(
        store.read(JOB_LOG), "step_no", "run_id", "result", "operation", "message"
    )
    assert [entry[:4] for entry in log_entries] == [
        (1, "run", "OK", None),
        (2, "run", "ERROR", "E"),
    ]
    assert "disk full" in log_entries[1][4]


def test_concurrent_appends_all_commit(spark, store):
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda n: append(
                    store, UNPARTITIONED_TABLE, create_range_df(spark, n, n + 1)
                ),
                range(6),
            )
        )
    assert collect_sorted_values(store.read(UNPARTITIONED_TABLE), "n") == list(range(6))

    store.compact(UNPARTITIONED_TABLE)
    assert len(store.snapshot().folders(UNPARTITIONED_TABLE)) == 1
    assert collect_sorted_values(store.read(UNPARTITIONED_TABLE), "n") == list(range(6))


def test_overwrite_conflict_preserves_concurrently_appended_rows(spark, store):
    with pytest.raises(ConcurrentModificationError), store.transaction() as transaction:
        transaction.replace(UNPARTITIONED_TABLE, create_range_df(spark, 0, 1))
        append(
            Store(spark, store.root), UNPARTITIONED_TABLE, create_range_df(spark, 8, 9)
        )
    assert collect_sorted_values(store.read(UNPARTITIONED_TABLE), "n") == [8]


def test_scratch_data_uses_configured_shared_dir(spark):
    shared_dir = spark.conf.get(CHECKPOINT_DIR)
    existing_checkpoints = set(Path(shared_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(shared_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 3
    assert new_scratch_path(spark).startswith(shared_dir)


def test_cluster_requires_configured_shared_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
