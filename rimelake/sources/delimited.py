"""CSV helpers for files on disk and for uploads that must be accepted or rejected as a whole."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions.text import non_empty_lines
from rimelake.operators.frames import with_computed_columns

# Spark CSV reader and writer options that round-trip any text unchanged.
LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_QUOTED_FIELD_PATTERN = r'(?:[^"]++|"")*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields. Double quotes inside a quoted field are escaped by doubling them."""

    def unquote(field: Column) -> Column:
        stripped = F.regexp_replace(field, f'^"({_QUOTED_FIELD_PATTERN})"?', "$1")
        return F.when(
            field.startswith('"'), F.replace(stripped, F.lit('""'), F.lit('"'))
        ).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f',((?:"{_QUOTED_FIELD_PATTERN})?+[^,]*+)'), 1
    )
    return F.when(line.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(line, ",")
    )


def split_csv(files_df: DataFrame, encoding: str) -> DataFrame:
    """Replace each file's `content` with its lowercase `header` and its `records`, one per non-empty line.

    Spark's CSV reader requires the same column order in all files and rejects individual lines. Here each
    file has its own header and stays in one row, so it can be rejected as a whole without a shuffle.
    """
    parsed_lines = F.transform(
        non_empty_lines(F.decode("content", encoding)), split_fields
    )
    output_columns = {
        "header": F.transform(F.get("table", 0), F.lower),
        "records": F.slice("table", 2, F.size("table")),
    }
    return (
        with_computed_columns(files_df, table=parsed_lines)
        .withColumns(output_columns)
        .drop("content", "table")
    )


def column_indices(header: Column, names: Sequence[str]) -> Column:
    """Return the zero-based index of each name in `header`. Missing names map to -1, for which `get` returns null."""
    return F.transform(
        F.lit(list(names)),
        lambda name: (F.array_position(header, name) - 1).cast("int"),
    )
