"""Route uploads to a destination folder based on their file name.

Source files are never moved. The content of a routed file is stored in a table under its new path,
because a table handles millions of small files far better than a file system does.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.text import file_name, remove_suffix
from rimelake.plans.job_log import Job, logged_job
from rimelake.plans.progress import filter_new_rows
from rimelake.sources.store import LARGE_VALUE_WRITE_OPTIONS, Store, Table
from rimelake.sources.tables import Inputs

ROUTED = "routed"
LEFT = "left"
SKIPPED = "skipped"
RAW_FOLDER = "Raw_files/"


@dataclass(frozen=True)
class UploadArea:
    """Top-level folder for one upload type. `route` maps a file name to its subfolder, or to null if invalid."""

    prefix: str
    done_folder: str
    route: Callable[[Column], Column]

    @property
    def table(self) -> Table:
        schema = "path string, modified_at timestamp_ntz, outcome string, new_path string, size_bytes bigint"
        name = f"{self.prefix.rstrip('/').lower()}_uploads"
        return Table(
            name,
            f"{schema}, content binary",
            partition_by=("outcome",),
            options=LARGE_VALUE_WRITE_OPTIONS,
        )


def parse_flash_filename(name: Column) -> Column:
    """Split a name of the form date_flash_kind_site.csv into its four parts, or return null if it does not match."""
    parts = F.split(remove_suffix(name, ".csv"), "_")
    return F.when(name.endswith(".csv") & (F.size(parts) == 4), parts)


def _flash_folder(name: Column) -> Column:
    parts = parse_flash_filename(name)
    date_path = F.concat_ws(
        "/", parts[0].substr(1, 4), parts[0].substr(5, 2), parts[0].substr(7, 2)
    )
    site_folder = F.concat_ws("/", parts[3], date_path, parts[2])
    folder = F.when(
        name.contains("Dynamics"), F.concat(F.lit("Dynamics/"), date_path)
    ).otherwise(site_folder)
    return F.when(parts.isNotNull(), folder)


def _workbook_folder(name: Column) -> Column:
    """Build the month/year/day/description path from a name of the form '<month> <year>-<day>-<description>.xlsx'."""
    parts = F.split(remove_suffix(name, ".xlsx"), "-")
    period = F.regexp_extract_all(F.get(parts, 0), F.lit(r"(?U)\S+"), 0)
    month = F.array_join(
        F.slice(period, 1, F.greatest(F.size(period) - 1, F.lit(0))), " "
    )
    description = F.translate(
        F.regexp_replace(F.get(parts, 2), r"(?U)^\s+|\s+\z", ""), " ", "_"
    )
    folder = F.concat_ws(
        "/", month, F.try_element_at(period, F.lit(-1)), F.get(parts, 1), description
    )
    return F.when(
        name.endswith(".xlsx") & (F.size(parts) == 3) & (F.size(period) >= 2), folder
    )


FLASH_AREA = UploadArea("Flash_EU/", "Processed_files/", _flash_folder)
COMMITMENTS_AREA = UploadArea("fixed_commitments/", "loaded/", _workbook_folder)


def plan_routes(uploads: DataFrame, area: UploadArea) -> DataFrame:
    """Return the area's uploads with their `outcome` and, if routed, their `new_path`.

    Files already in the raw or done folder are left in place. Files with an invalid name are skipped.
    """
    path = F.col("path")
    name = file_name(F.col("path"))
    already_routed = path.contains(RAW_FOLDER) | path.contains(area.done_folder)
    new_path = F.concat(
        F.lit(area.prefix + RAW_FOLDER), area.route(name), F.lit("/"), name
    )
    files = uploads.filter(path.startswith(area.prefix)).withColumn(
        "new_path", F.when(~already_routed, new_path)
    )
    outcome = (
        F.when(already_routed, LEFT)
        .when(F.col("new_path").isNull(), SKIPPED)
        .otherwise(ROUTED)
    )
    return files.withColumns({"outcome": outcome, "size_bytes": F.length("content")})


def route_new_uploads(job: Job, uploads: DataFrame, area: UploadArea) -> None:
    """Record the outcome of each new upload, storing content only for routed files."""
    routes = filter_new_rows(
        job.transaction, area.table, plan_routes(uploads, area), "path"
    )
    routes = routes.withColumn(
        "content", F.when(F.col("outcome") == ROUTED, F.col("content"))
    )
    job.record_outcomes(area.table, routes, "outcome", [ROUTED, LEFT, SKIPPED])


def route_uploads(
    store: Store, uploads: DataFrame, area: UploadArea, run_id: str | None = None
) -> None:
    """Run upload routing as a standalone job. Reruns skip uploads that were already processed."""
    with logged_job(store, "UPLOAD_ROUTING", run_id) as job:
        route_new_uploads(job, uploads, area)


def read_routed_content(store: Store, area: UploadArea, new_path: str) -> bytes | None:
    """Return the content of the latest upload routed to `new_path`, or None if there is none."""
    matches = store.read(area.table).filter(
        (F.col("outcome") == ROUTED) & (F.col("new_path") == new_path)
    )
    latest = (
        matches.orderBy(F.desc("modified_at"), F.desc("path")).select("content").first()
    )
    return bytes(latest.content) if latest else None


def get_skipped_uploads(store: Store, area: UploadArea) -> DataFrame:
    """Return the uploads that must be renamed before they can be routed."""
    return (
        store.read(area.table)
        .filter(F.col("outcome") == SKIPPED)
        .select("path", "modified_at")
    )


def _build_routing_report(
    spark: SparkSession, data_dir: str, area: UploadArea
) -> DataFrame:
    store = Store.scratch(spark)
    route_uploads(store, Inputs(spark, data_dir).table("upload_files"), area)
    return store.read(area.table).select("path", "outcome", "new_path", "size_bytes")


def flash_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route flash reports by the site, date and kind in their file names, and return the outcomes."""
    return _build_routing_report(spark, data_dir, FLASH_AREA)


def commitments_file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route workbooks by the month, day and description in their file names, and return the outcomes."""
    return _build_routing_report(spark, data_dir, COMMITMENTS_AREA)
