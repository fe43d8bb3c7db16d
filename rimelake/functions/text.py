"""Text and path expressions. Characters are Unicode code points throughout."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def translate_values(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up `value` in a small, static `mapping`, returning null if there is no match."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), value
    )


def path_segment(path: Column, index: int) -> Column:
    """Return the path segment at a 1-based `index` (negative counts from the end), or null if out of range."""
    return F.try_element_at(F.split(path, "/"), F.lit(index))


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def remove_suffix(text: Column, suffix: str) -> Column:
    return F.regexp_replace(text, rf"\Q{suffix}\E\z", "")


def unicode_upper(text: Column) -> Column:
    """Convert to uppercase using Unicode case mapping, regardless of the executor locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def every_second_character(text: Column) -> Column:
    """Return every second character, starting with the first."""
    return F.regexp_replace(text, "(?s)(.).?", "$1")


def split_words(line: Column) -> Column:
    """Split on single spaces, keeping empty strings."""
    return F.split(line, " ")


def non_empty_lines(text: Column) -> Column:
    """Split text on LF, CR or CRLF line endings and drop empty lines."""
    return F.array_remove(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), "")


def safe_directory_name(text: Column) -> Column:
    """Return a unique, filesystem-safe name. Unsafe text becomes a sanitized prefix plus its SHA-256 hash."""
    prefix = F.left(F.regexp_replace(text, r"[^\w-]+", "_"), F.lit(32))
    return F.when(text.rlike(r"^[A-Za-z0-9][\w-]{0,99}\z"), text).otherwise(
        F.concat_ws(".", prefix, F.sha2(text, 256))
    )
