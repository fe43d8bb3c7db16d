"""The way into Python: Arrow batches, cut down to a size that bounds a worker's memory."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import rimelake
from rimelake.llm.ragged import run_offsets

# The functions travel inside the tasks, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(rimelake)

SLICE_BYTES = 1024 * 1024

Batches = Iterable[pa.RecordBatch]


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Run `transform` over each partition. It yields lists of columns, which are cast to `schema`."""
    result = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result)

    def as_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)

    as_batches.__name__ = transform.__name__
    return rows.mapInArrow(as_batches, result)


def slice_batches(
    batches: Batches, column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Non-empty slices that hold at most `size` bytes of `column`, plus one row."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64)
        )
        for start, stop in pairwise(
            run_offsets((np.cumsum(lengths) - lengths) // size)
        ):
            yield batch.slice(start, stop - start)


def slice_batches_by_group(
    batches: Batches, keys: Sequence[str], column: str, size: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Like `slices` for rows sorted by integer `keys`, never cutting a group. Also gives the groups' offsets."""
    unfinished: list[pa.RecordBatch] = []
    for part in slice_batches(batches, column, size):
        batch = pa.concat_batches([*unfinished, part])
        offsets = run_offsets(*(column_to_numpy(batch, key) for key in keys))[:-1]
        if offsets[-1]:
            yield batch.slice(0, offsets[-1]), offsets
        unfinished = [batch.slice(offsets[-1])]
    for batch in unfinished:
        yield batch, np.array([0, batch.num_rows])


def column_to_numpy(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch[column].to_numpy(zero_copy_only=False)
