"""Check that all expected interfaces delivered files, per day across the network and per site."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import head_office_yesterday
from rimelake.operators.frames import create_values_df, union_all
from rimelake.plans.job_log import INSERT, logged_job
from rimelake.plans.wms.interfaces import (
    STAGED_INTERFACES,
    classify_files,
    filter_by_interface,
    read_landed_xml,
)
from rimelake.plans.wms.parsing import filter_well_formed_files
from rimelake.sources.schemas import SITE_KEY
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

COMPLETENESS_REPORT = Table(
    "interface_completeness",
    "report_day date, n_files bigint, file_counts string, missing string, status string",
)


def build_completeness_report(counts: DataFrame, days: Collection[date]) -> DataFrame:
    """Build one report row for each of `days`. `counts` holds `n_files` by `report_day` and `interface`."""
    calendar = create_values_df(counts.sparkSession, "report_day", set(days), "date")
    by_interface = (
        counts.groupBy("report_day")
        .pivot("interface", STAGED_INTERFACES)
        .sum("n_files")
    )
    report = calendar.join(by_interface, "report_day", "left").select(
        "report_day",
        sum(map(F.zeroifnull, STAGED_INTERFACES)).alias("n_files"),
        F.concat_ws(
            ", ", *(F.concat(F.lit(f"{name}: "), name) for name in STAGED_INTERFACES)
        ).alias("file_counts"),
        F.concat_ws(
            ", ", *(F.when(F.col(name).isNull(), name) for name in STAGED_INTERFACES)
        ).alias("missing"),
    )
    status = (
        F.when(F.col("missing") == "", "SUCCESS")
        .when(F.col("n_files") == 0, "FAIL")
        .otherwise("CHECK")
    )
    return report.withColumn("status", status)


def write_completeness_report(
    store: Store,
    counts: DataFrame,
    days: Collection[date] | None = None,
    run_id: str | None = None,
) -> None:
    """Upsert the report rows for `days` (default: yesterday in the head office time zone)."""
    days = [head_office_yesterday()] if days is None else sorted(set(days))
    with logged_job(store, "INTERFACE_COMPLETENESS", run_id) as job:
        retained = job.transaction.read(COMPLETENESS_REPORT).filter(
            ~F.col("report_day").isin(days)
        )
        job.transaction.replace(
            COMPLETENESS_REPORT,
            retained.unionByName(build_completeness_report(counts, days)),
        )
        job.log("Reported the days", INSERT, COMPLETENESS_REPORT, len(days))


def get_arrival_days(spark: SparkSession, data_dir: str) -> list[date]:
    """Return every date from the first to the last file arrival, inclusive."""
    files = classify_files(Inputs(spark, data_dir).table("xml_files"))
    return (
        files.select(F.sequence(F.min("parsing_day"), F.max("parsing_day"))).first()[0]
        or []
    )


def _count_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count well-formed files per site, expected interface and day."""
    files = classify_files(
        filter_well_formed_files(
            filter_by_interface(read_landed_xml(spark, data_dir), *STAGED_INTERFACES)
        )
    )
    report_day = F.col("parsing_day").alias("report_day")
    return files.groupBy(*SITE_KEY, "interface", report_day).agg(
        F.count("*").alias("n_files")
    )


def interface_completeness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily report of file counts per interface, missing interfaces and overall status."""
    store = Store.scratch(spark)
    write_completeness_report(
        store, _count_deliveries(spark, data_dir), get_arrival_days(spark, data_dir)
    )
    return store.read(COMPLETENESS_REPORT)


def site_missing_interfaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file count, missing days and days since the last file for each known site and expected interface."""
    days = get_arrival_days(spark, data_dir)
    facilities = (
        Inputs(spark, data_dir)
        .table("facilityinfo")
        .select(*SITE_KEY, F.lit(True).alias("listed"))
    )

    def summarize_interface(interface: str) -> Column:
        matches_interface = F.col("interface") == interface
        return F.struct(
            F.lit(interface).alias("interface"),
            (F.count("listed") > 0).alias("listed"),
            F.sum(F.when(matches_interface, F.col("n_files")).otherwise(0)).alias(
                "n_files"
            ),
            F.max(F.when(matches_interface, F.col("report_day"))).alias("last_day"),
            (len(days) - F.count_if(matches_interface))
            .cast("int")
            .alias("days_missing"),
        )

    sites = union_all([_count_deliveries(spark, data_dir), facilities]).groupBy(
        *SITE_KEY
    )
    report = sites.agg(
        F.array(*map(summarize_interface, STAGED_INTERFACES)).alias("all")
    ).select(*SITE_KEY, F.inline("all"))
    return report.withColumn(
        "silent_days", F.datediff(F.lit(max(days, default=None)), "last_day")
    )
