"""Job audit log, with one record per job step and the number of rows it affected."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions.dates import timestamp_literal, utc_now
from rimelake.sources.store import Store, Table, Transaction

logger = logging.getLogger(__name__)

JOB_LOG = Table(
    "job_log",
    """run_id string, step_no int, proc_name string, result string, operation string, metric string,
    db_object_affected string, rows_affected bigint, message string, logged_at timestamp_ntz""",
    format="json",
)

# Codes for the log's `operation` column.
INSERT = "I"
UPDATE = "U"
DELETE = "D"
MERGE = "M"
ERROR = "E"


def new_run_id() -> str:
    return uuid.uuid4().hex


class Job:
    """A single job run, with its transaction, start time and buffered log records."""

    def __init__(self, transaction: Transaction, name: str, run_id: str):
        self.transaction = transaction
        self.name = name
        self.run_id = run_id
        self.started_at = utc_now()
        self._lines: list[dict[str, Any]] = []
        self.log("Started")

    @property
    def stamp(self) -> Column:
        """The run's start timestamp in UTC, for audit columns."""
        return timestamp_literal(self.started_at)

    def log(
        self,
        message: str,
        operation: str | None = None,
        table: Table | None = None,
        rows: int = 0,
        metric: str | None = None,
    ) -> None:
        is_error = operation == ERROR
        level = logging.ERROR if is_error else logging.INFO
        logger.log(level, "%s [%s] %s (%d rows)", self.name, self.run_id, message, rows)
        self._lines.append(
            {
                "run_id": self.run_id,
                "step_no": len(self._lines) + 1,
                "proc_name": self.name,
                "result": "ERROR" if is_error else "OK",
                "operation": operation,
                "metric": metric,
                "db_object_affected": table.name if table else None,
                "rows_affected": rows,
                "message": message,
                "logged_at": utc_now(),
            }
        )

    def insert(
        self, table: Table, rows: DataFrame, message: str, rebalance: bool = True
    ) -> int:
        """Append rows to a table, then log and return the number of rows written."""
        write_result = self.transaction.append(
            table, rows, rebalance, {"row": F.lit(True)}
        )
        self.log(message, INSERT, table, write_result.counts["row"])
        return write_result.counts["row"]

    def rebuild(self, table: Table, rows: DataFrame, message: str) -> int:
        """Overwrite a table, then log and return the number of rows written."""
        self.transaction.retire(table, self.transaction.folders(table))
        return self.insert(table, rows, message)

    def record_outcomes(
        self,
        tracking_table: Table,
        rows: DataFrame,
        column: str,
        outcomes: Sequence[str],
    ) -> dict[str, int]:
        """Append one row per processed input to `tracking_table`, and log the count of each outcome in `column`."""
        conditions = {outcome: F.col(column) == outcome for outcome in outcomes}
        counts = self.transaction.append(
            tracking_table, rows, rebalance=False, count=conditions
        ).counts
        for outcome in outcomes:
            self.log(
                f"Inputs with {column} {outcome}",
                INSERT,
                tracking_table,
                counts[outcome],
                outcome,
            )
        return counts

    def fail(self, error: Exception) -> None:
        """Replace the buffered step records with the error, since those steps are rolled back."""
        del self._lines[1:]
        self.log(f"{type(error).__name__}: {error}", ERROR)

    def write_log(self, transaction: Transaction) -> None:
        transaction.append_records(JOB_LOG, self._lines)


@contextmanager
def logged_job(store: Store, name: str, run_id: str | None = None) -> Iterator[Job]:
    """Run a block as a job, committing its changes and log records atomically.

    If the block fails, its changes are rolled back and the error is logged and re-raised.
    """
    job = None
    try:
        with store.transaction() as transaction:
            job = Job(transaction, name, run_id or new_run_id())
            yield job
            job.log("Finished")
            job.write_log(transaction)
    except Exception as error:
        if job is not None:
            job.fail(error)
            with store.transaction() as transaction:
                job.write_log(transaction)
        raise
