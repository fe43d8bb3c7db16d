"""Array and map expressions with no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def map_last_wins(keys: Column, values: Column) -> Column:
    """Build a map from two parallel arrays, keeping the last value for duplicate keys."""

    def build_map(arrays: Column) -> Column:
        map_keys = arrays["keys"]
        map_values = arrays["values"]
        last_entries = F.transform(
            _last_occurrence_indexes(map_keys),
            lambda i: F.struct(map_keys[i], map_values[i]),
        )
        has_duplicates = F.size(F.array_distinct(map_keys)) < F.size(map_keys)
        return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(
            F.map_from_arrays(map_keys, map_values)
        )

    return let(F.struct(keys.alias("keys"), values.alias("values")), build_map)


def _last_occurrence_indexes(array: Column) -> Column:
    """Return the index of each distinct element's last occurrence, in ascending order."""

    def keep_last_occurrences(entries: Column) -> Column:
        return F.filter(
            entries,
            lambda entry, i: ~F.get(entries, i + 1)["member"].eqNullSafe(
                entry["member"]
            ),
        )

    indexed = F.transform(
        array, lambda element, i: F.struct(element.alias("member"), i.alias("place"))
    )
    return F.sort_array(let(F.sort_array(indexed), keep_last_occurrences)["place"])


def interleave(first: Column, second: Column) -> Column:
    """Interleave the elements of two arrays of equal length."""
    return F.flatten(
        F.zip_with(first, second, lambda left, right: F.array(left, right))
    )


def slice_from_end(array: Column, start: int, stop: int) -> Column:
    """Slice like Python's `array[start:stop]` with negative bounds, clamped to the start of the array."""
    start_index, stop_index = (
        F.greatest(F.size(array) + bound, F.lit(0)) for bound in (start, stop)
    )
    return F.slice(
        array, start_index + 1, F.greatest(stop_index - start_index, F.lit(0))
    )
