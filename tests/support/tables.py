"""Helpers for reading and writing input tables without Spark and for comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from rimelake.plans.kpi.manual import STAGED_SCHEMA
from rimelake.sources.schemas import INPUT_SCHEMAS, QUANTITY, SITE_KEY, columns_ddl

SCHEMAS = {
    **INPUT_SCHEMAS,
    "manual_kpi_stg": STAGED_SCHEMA,
    "dock_events": f"{columns_ddl([*SITE_KEY, 'appointment_id', 'event_type'], 'string')}, event_date timestamp_ntz",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double",
    "nation": "n_nationkey int, n_name string",
    "part": "p_partkey bigint, p_name string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int",
    "documents": "doc_id bigint, text string",
    "orders": """o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double,
        o_orderdate timestamp_ntz, o_orderpriority string""",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    QUANTITY: pa.decimal128(18, 4),
}


def get_column_types(table_name: str) -> dict[str, str]:
    return dict(
        column.split() for column in re.split(r",\s+", SCHEMAS[table_name].strip())
    )


def write_table(
    data_dir: Path, table_name: str, rows: Iterable[Mapping], part: str | None = None
) -> None:
    """Write an input table as Parquet, or add a part file to it if `part` is given. Omitted columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in get_column_types(table_name).items()
        }
    )
    path = Path(data_dir) / f"{table_name}.parquet"
    if part:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def read_table(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of values for a single column."""
    rows = sorted(
        (tuple(row.values()) for row in collect_rows(df.select(*columns))),
        key=_sort_key,
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def assert_same_rows(
    actual: DataFrame | list[dict], expected: Iterable[Mapping]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only doubles are compared with a tolerance."""
    actual, expected = (
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    ), list(expected)
    columns = sorted(expected[0]) if expected else []
    if actual and expected:
        assert sorted(actual[0]) == columns
    sorted_actual, sorted_expected = (
        sorted(rows, key=lambda row: _sort_key(row[name] for name in columns))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in columns
            if not _values_equal(actual_row[name], expected_row[name])
        }
        assert (
            not mismatches
        ), f"{mismatches} in {expected_row}; {len(sorted_actual)} rows for {len(sorted_expected)}"
    assert len(sorted_actual) == len(sorted_expected)


def _sort_key(values: Iterable) -> tuple:
    exact_keys, float_keys = [], []
    for value in values:
        exact_keys.append(
            (value is None, 0 if value is None or isinstance(value, float) else value)
        )
        float_keys.append(
            round(value, 6) if isinstance(value, float) and not math.isnan(value) else 0
        )
    return exact_keys, float_keys


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, (float, int, Decimal)):
        return (
            math.isclose(actual, expected, rel_tol=1e-10, abs_tol=1e-10)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected
