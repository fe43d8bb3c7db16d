"""Export tables as daily packages that external consumers can read without this library.

    <target>/manifests/000000000002.json         one JSON line per package; the highest version is current
    <target>/<table>/<export_id>/package=<day>/  the package's Parquet files, with all columns

Each export writes to new folders before publishing the next manifest, so every package in a
manifest is complete and immutable.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.numbers import total
from rimelake.plans.kpi.reports import kpi_five_source_report
from rimelake.plans.scope import Scope
from rimelake.session import new_scratch_path
from rimelake.sources.filesystem import FileSystem
from rimelake.sources.schemas import SITE_KEY, TOTAL
from rimelake.sources.tables import Inputs

# The (units, weight) columns summed for each table's control totals.
CONTROL_TOTAL_COLUMNS = {
    "movements": ("units", "gross_weight"),
    "kpi_report": ("current_units", "current_gross_weight"),
}

UNDATED = "undated"

_MANIFEST_SCHEMA = f"""table_name string, report_date date, row_count bigint, sites bigint, customers bigint,
    control_units {TOTAL}, control_weight {TOTAL}, files bigint, folder string"""


class ControlTotalsMismatchError(RuntimeError):
    """Raised when an export's control totals do not match the source. No manifest is published."""


def export_packages(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    target: str,
    scope: Scope = Scope(),
) -> None:
    """Export the days in `scope`, replacing their existing packages. Defaults to all days plus undated rows."""
    fs = FileSystem(spark, target)
    latest_manifest = fs.last_name(f"{target}/manifests/*.json")
    existing_packages = map(
        json.loads,
        (
            fs.read_text(f"{target}/manifests/{latest_manifest}").splitlines()
            if latest_manifest
            else []
        ),
    )

    def is_replaced(package: dict) -> bool:
        is_in_scope = scope.days is None or package["report_date"] in map(
            str, scope.days
        )
        return package["table_name"] in tables and is_in_scope

    packages = [package for package in existing_packages if not is_replaced(package)]
    for table_name, df in tables.items():
        packages += _export_table(table_name, Scope(scope.days).restrict(df), target)
    next_version = (
        int(latest_manifest.removesuffix(".json")) + 1 if latest_manifest else 1
    )
    manifest_text = "".join(
        json.dumps(package, default=str) + "\n" for package in packages
    )
    if not fs.publish_text(
        f"{target}/manifests/{next_version:012d}.json", manifest_text
    ):
        raise RuntimeError(f"Another delivery to {target} was published meanwhile.")


def _export_table(table_name: str, df: DataFrame, target: str) -> list[dict]:
    """Write a table's packages, read them back to verify control totals, and return one manifest entry per day."""
    folder = f"{table_name}/{uuid.uuid4().hex}"
    output_df = df.withColumn(
        "package", F.coalesce(F.col("report_date").cast("string"), F.lit(UNDATED))
    )
    output_df.hint("rebalance", "package").write.partitionBy("package").parquet(
        f"{target}/{folder}"
    )

    exported_df = df.sparkSession.read.schema(output_df.schema).parquet(
        f"{target}/{folder}"
    )
    source_totals, exported_totals = (
        _compute_control_totals(side_df, *CONTROL_TOTAL_COLUMNS[table_name])
        for side_df in (df, exported_df)
    )
    if source_totals != exported_totals:
        raise ControlTotalsMismatchError(
            f"The packages in {target}/{folder} do not match their source."
        )
    file_counts = dict(
        exported_df.groupBy("report_date")
        .agg(F.count_distinct("_metadata.file_path"))
        .collect()
    )
    return [
        {
            "table_name": table_name,
            **totals,
            "files": file_counts[day],
            "folder": f"{folder}/package={day or UNDATED}",
        }
        for day, totals in exported_totals.items()
    ]


def _compute_control_totals(
    df: DataFrame, units_column: str, weight_column: str
) -> dict:
    """Compute daily control totals, pre-aggregating by account to limit row expansion from the distinct counts."""
    sum_exprs = [
        total(units_column).alias(units_column),
        total(weight_column).alias(weight_column),
    ]
    account_totals_df = df.groupBy("report_date", *SITE_KEY, "customer_id").agg(
        F.count("*").alias("rows"), *sum_exprs
    )
    daily_totals_df = account_totals_df.groupBy("report_date").agg(
        F.sum("rows").alias("row_count"),
        F.count_distinct(F.struct(*SITE_KEY)).alias("sites"),
        F.count_distinct("customer_id").alias("customers"),
        total(units_column).alias("control_units"),
        total(weight_column).alias("control_weight"),
    )
    return {row.report_date: row.asDict() for row in daily_totals_df.collect()}


def read_manifest(spark: SparkSession, target: str) -> DataFrame:
    """Return the packages in the latest manifest, each with its control totals and `folder` relative to `target`."""
    latest_manifest = FileSystem(spark, target).last_name(f"{target}/manifests/*.json")
    if latest_manifest is None:
        return spark.createDataFrame([], _MANIFEST_SCHEMA)
    return spark.read.json(f"{target}/manifests/{latest_manifest}", _MANIFEST_SCHEMA)


def gold_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all movements and the full customer KPI report, and return the manifest."""
    movements_df = Inputs(spark, data_dir).table("inventory_consolidated")
    target = new_scratch_path(spark)
    export_packages(
        spark,
        {
            "movements": movements_df,
            "kpi_report": kpi_five_source_report(spark, data_dir),
        },
        target,
    )
    return read_manifest(spark, target).drop("folder")
