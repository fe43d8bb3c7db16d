"""Load incoming CSV files into a Parquet table using schema inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import functions as F

from rimelake.plans.job_log import logged_job
from rimelake.sources.delimited import LOSSLESS_CSV_OPTIONS
from rimelake.sources.store import Store, Table


def load_csv(
    store: Store,
    csv_path: str,
    table_name: str,
    type_overrides: Mapping[str, str] | None = None,
    run_id: str | None = None,
) -> Table:
    """Overwrite a table from CSV files with a header row, and return the table.

    Column types are inferred and logged; `type_overrides` overrides them by column name. Values are
    cast from the raw strings, so numeric-looking codes keep their leading zeros when declared as
    strings, and timestamps keep their wall-clock value in any session time zone.
    """
    spark = store.spark
    with logged_job(store, "CSV_LOAD", run_id) as job:
        csv_dtypes = (
            spark.read.options(inferSchema=True, **LOSSLESS_CSV_OPTIONS)
            .csv(csv_path)
            .dtypes
        )
        inferred_types = {
            name: "timestamp_ntz" if dtype == "timestamp" else dtype
            for name, dtype in csv_dtypes
        }
        job.log(
            "Found the columns "
            + ", ".join(f"{name} {dtype}" for name, dtype in inferred_types.items())
        )

        target_types = {
            name: (type_overrides or {}).get(name, dtype)
            for name, dtype in inferred_types.items()
        }
        string_schema = ", ".join(
            f"{_quote_identifier(name)} string" for name in inferred_types
        )
        raw_df = (
            spark.read.schema(string_schema)
            .options(enforceSchema=False, **LOSSLESS_CSV_OPTIONS)
            .csv(csv_path)
        )
        cast_exprs = [
            F.nullif(F.col(_quote_identifier(name)), F.lit("")).cast(dtype).alias(name)
            for name, dtype in target_types.items()
        ]

        table = Table(
            table_name,
            ", ".join(
                f"{_quote_identifier(name)} {dtype}"
                for name, dtype in target_types.items()
            ),
        )
        job.rebuild(table, raw_df.select(*cast_exprs), "Stored the rows")
        return table


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
