"""Run independent steps concurrently so that straggler tasks in one do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class ParallelStepsError(RuntimeError):
    """Raised after all steps finish if any failed. `errors` maps failed step names to their exceptions."""

    def __init__(self, errors: dict[str, BaseException]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = errors


def run_in_parallel(
    spark: SparkSession, steps: Mapping[str, Callable[[], None]]
) -> None:
    """Run all steps concurrently in a thread pool. Failures are raised only after every step has finished."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        raise ParallelStepsError(errors) from next(iter(errors.values()))
