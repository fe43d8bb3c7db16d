"""Run streaming queries that apply each micro-batch to the store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rimelake.plans.job_log import Job, logged_job
from rimelake.sources.store import Store

POLL_SECONDS = 60

BatchStep = Callable[[Job, DataFrame], None]


def apply_batch(
    store: Store,
    name: str,
    step: BatchStep,
    batch: DataFrame,
    batch_id: int,
    query_id: str,
) -> None:
    """Run `step` on a micro-batch as one logged job, unless the batch is already committed to the store.

    Spark replays the last batch if the query stopped before checkpointing it. The batch ID is
    committed in the same transaction as the batch's changes, so replays are detected and skipped.
    """
    marker_key = f"stream/{name}"
    last_committed = store.snapshot().mark(marker_key, {"query": query_id, "batch": -1})
    if last_committed["query"] != query_id:
        raise RuntimeError(
            f"The checkpoint of {name} is not the one that filled the store."
        )
    if batch_id > last_committed["batch"]:
        with logged_job(store, name.upper(), f"{query_id}/{batch_id}") as job:
            step(job, batch)
            job.transaction.set_mark(marker_key, {"query": query_id, "batch": batch_id})


def run_stream(
    store: Store,
    name: str,
    source: DataFrame,
    step: BatchStep,
    poll_seconds: int | None = None,
) -> StreamingQuery:
    """Process all available data with `step` and stop, or return a running query if `poll_seconds` is set.

    The checkpoint is saved under the store root, so a later call resumes where this one stopped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        apply_batch(store, name, step, batch, batch_id, query_id)

    writer = source.writeStream.foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
    if poll_seconds is not None:
        return writer.trigger(processingTime=f"{poll_seconds} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
