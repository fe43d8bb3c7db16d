"""Read and write JSON Lines records whose last field is raw JSON, preserved verbatim.

Spark's JSON writer would either escape the raw JSON as a string or parse it, which reformats its
numbers and limits its depth and size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rimelake.operators.frames import with_computed_columns

LINE_COLUMN = "value"

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def to_json_lines(
    df: DataFrame, json_column: str, partition_columns: Sequence[str]
) -> DataFrame:
    """Keep `partition_columns` and serialize all other columns into one JSON object, with `json_column` last."""
    envelope = F.to_json(
        F.struct(
            *(
                name
                for name in df.columns
                if name not in (json_column, *partition_columns)
            )
        ),
        _WRITE_OPTIONS,
    )
    prefix = F.regexp_replace(envelope, r"\}\z", f',"{json_column}":')
    return df.select(
        F.concat(prefix, F.coalesce(json_column, F.lit("null")), F.lit("}")).alias(
            LINE_COLUMN
        ),
        *partition_columns,
    )


def from_json_lines(
    lines_df: DataFrame,
    schema: StructType,
    json_column: str,
    options: Mapping[str, str],
) -> DataFrame:
    """Parse `to_json_lines` output, keeping `json_column` as raw JSON and matching the other fields by name.

    Their values cannot contain the delimiter, because its quotes would be escaped.
    """
    delimiter = f',"{json_column}":'
    envelope_schema = StructType(
        [
            field
            for field in schema
            if field.name not in (json_column, *lines_df.columns)
        ]
    )
    position = F.instr(LINE_COLUMN, delimiter)
    envelope = F.when(
        position > 0, F.concat(F.substring_index(LINE_COLUMN, delimiter, 1), F.lit("}"))
    ).otherwise(F.col(LINE_COLUMN))
    raw_json = F.when(
        position > 0,
        F.substr(
            LINE_COLUMN,
            position + len(delimiter),
            F.length(LINE_COLUMN) - position - len(delimiter),
        ),
    )
    parsed_df = with_computed_columns(
        lines_df, envelope=F.from_json(envelope, envelope_schema, dict(options))
    )
    return parsed_df.select(
        "envelope.*",
        raw_json.alias(json_column),
        *(name for name in lines_df.columns if name != LINE_COLUMN),
    )
