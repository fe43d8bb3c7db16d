"""Load manually entered KPIs. Sites often resubmit a day's data, so only the latest version is kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.dates import SQL_TIMESTAMP_PATTERN, parse_date, parse_timestamp
from rimelake.operators.joins import Lookup
from rimelake.operators.ranking import top_n_per_group
from rimelake.plans.job_log import INSERT, logged_job
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_KEY, QUANTITY, columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

# Staging column -> KPI column, for measures.
MEASURE_COLUMN_MAP = {
    "pallet_capacity": "current_pallet_capacity",
    "current_units": "current_units",
    "current_net_weight": "current_net_weight",
    "current_gross_weight": "current_gross_weight",
    "current_volume": "current_volume",
    "current_pallets": "current_pallets",
    "current_pallet_occupancy_total": "current_pallet_occupancy",
    "inbound_units": "in_units",
    "inbound_net_weight": "in_net_weight",
    "inbound_gross_weight": "in_gross_weight",
    "inbound_catch_weight": "in_catch_weight",
    "inbound_volume": "in_volume",
    "inbound_total_documents": "in_total_receipts",
    "inbound_pallets": "in_pallets",
    "outbound_units": "out_units",
    "outbound_case_pick_units": "out_unit_pick_units",
    "outbound_net_weight": "out_net_weight",
    "outbound_gross_weight": "out_gross_weight",
    "outbound_catch_weight": "out_catch_weight",
    "outbound_volume": "out_volume",
    "outbound_total_documents": "out_total_orders",
    "outbound_pallets": "out_pallets",
    "outbound_cut_units": "out_cut_units",
    "outbound_partial_pick_units": "out_casepick_unit_qty",
    "outbound_partial_pick_catch_weight": "out_casepick_catch_qty",
    "outbound_partial_pick_gross_weight": "out_casepick_gross_weight",
    "outbound_partial_pick_pallets": "out_casepick_pallets",
    "outbound_full_pallet_pick_units": "out_palpick_unit_qty",
    "outbound_full_pallet_pick_catch_weight": "out_palpick_catch_qty",
    "outbound_full_pallet_pick_gross_weight": "out_palpick_gross_weight",
    "outbound_full_pallet_pick_pallets": "out_palpick_pallets",
    "outbound_total_lpn": "out_total_lpns",
    "item_count": "item_count",
    "whse_lot_count": "whse_lot_count",
    "outbound_amc_cut_units": "total_amc_out_cut_units",
    "adjustment_amc_adjusted_units_total": "total_amc_adjusted_units",
    "adjustment_amc_adjusted_units_plus": "amc_adjusted_units_plus",
    "adjustment_amc_adjusted_units_minus": "amc_adjusted_units_minus",
    "adjustment_total_adjusted_units_plus": "total_adjusted_units_plus",
    "adjustment_total_adjusted_units_minus": "total_adjusted_units_minus",
    "adjustment_total_adjusted_units_total": "total_adjusted_units",
}

# Staging column -> KPI column, for units of measure.
UOM_COLUMN_MAP = {
    "uoms_date_timezone": "timezone_uom",
    "uoms_weight_uom": "weight_uom",
    "uoms_dimension_uom": "dimension_uom",
    "uoms_volume_uom": "volume_uom",
    "uoms_distance_uom": "distance_uom",
    "uoms_temperature_uom": "temperature_uom",
    "uoms_monetary_uom": "monetary_uom",
}

# Dock measures, stored once per direction with an "in_" or "out_" prefix.
DOCK_MEASURES = [
    "loads_total",
    "no_show_appointments",
    "late_appointments",
    "total_turn_time",
    "total_dwell_time",
    "loads_live",
    "loads_live_late",
    "loads_live_not_turned_ot",
    "loads_drop",
    "loads_drop_late",
    "loads_drop_not_turned_ot",
    "loads_rail",
    "loads_rail_late",
    "loads_rail_not_turned_ot",
    "loads_floor_loaded",
    "floor_loads_ntot",
    "loads_live_late_ntot",
    "loads_drop_late_ntot",
    "loads_rail_late_ntot",
    "floor_loads_late_ntot",
    "loads_live_deprioritized",
    "loads_drop_deprioritized",
    "loads_rail_deprioritized",
    "floor_loads_deprioritized",
]

# Measures that are not part of manual submissions and are stored as 0.
PLACEHOLDER_COLUMNS = [
    "avg_lead_time",
    "out_receipt_case_pick_calc",
    "out_billing_case_pick_calc",
    *(
        f"{direction}_{measure}"
        for direction in ("in", "out")
        for measure in DOCK_MEASURES
    ),
]

_ID_COLUMNS = [
    "filename",
    *ACCOUNT_KEY,
    "sap_customer_id",
    "creator_id",
    "last_updater_id",
]
_STRING_COLUMNS = [*_ID_COLUMNS, *UOM_COLUMN_MAP.values()]
_TIMESTAMP_COLUMNS = ["create_date", "last_update_date"]

STAGED_SCHEMA = f"{columns_ddl(['report_date', *_ID_COLUMNS, *UOM_COLUMN_MAP, *_TIMESTAMP_COLUMNS], 'string')}, {columns_ddl(MEASURE_COLUMN_MAP, QUANTITY)}"

MANUAL_KPIS = Table(
    "manual_kpis",
    f"""report_date date, {columns_ddl(_STRING_COLUMNS, "string")}, {columns_ddl(MEASURE_COLUMN_MAP.values(), QUANTITY)},
    {columns_ddl(PLACEHOLDER_COLUMNS, "bigint")}, {columns_ddl([*_TIMESTAMP_COLUMNS, "au_created_date"], "timestamp_ntz")}""",
    partition_by=("report_date",),
)

SUMMARY_COLUMNS = [
    "report_date",
    "filename",
    *ACCOUNT_KEY,
    "sap_customer_id",
    "current_pallet_capacity",
    "current_units",
    "current_pallet_occupancy",
    "in_units",
    "in_total_receipts",
    "out_units",
    "out_casepick_unit_qty",
    "total_adjusted_units",
    "in_loads_total",
    "weight_uom",
    "last_update_date",
]

# Filenames have the form <facility>_<customer>_<timestamp>. Files sharing this key are versions of one submission.
SUBMISSION_KEY = ["report_date", "named_facility", "named_customer"]


def parse_filename_parts() -> dict[str, Column]:
    names = ["named_facility", "named_customer", "version"]
    return {
        name: F.split_part("filename", F.lit("_"), F.lit(position))
        for position, name in enumerate(names, start=1)
    }


def parse_submissions(staged: DataFrame) -> DataFrame:
    """Rename staging columns, parse dates, timestamps and filenames, and drop rows without a valid report date."""
    timestamps = {
        name: parse_timestamp(F.col(name), SQL_TIMESTAMP_PATTERN)
        for name in _TIMESTAMP_COLUMNS
    }
    column_map = MEASURE_COLUMN_MAP | UOM_COLUMN_MAP
    renamed = staged.toDF(*(column_map.get(name, name) for name in staged.columns))
    parsed = renamed.withColumns(
        {
            "report_date": parse_date(F.col("report_date")),
            **timestamps,
            **parse_filename_parts(),
        }
    )
    return parsed.filter(F.col("report_date").isNotNull())


def get_latest_submissions(staged: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Deduplicate to one row per submission, keeping the lexicographically highest version.

    Ties are broken in ascending order of `customer_id`, then the summary columns, then the remaining
    columns (each group taken alphabetically), so the result does not depend on input order.
    """
    value_columns = {
        *_STRING_COLUMNS,
        *_TIMESTAMP_COLUMNS,
        *MEASURE_COLUMN_MAP.values(),
    }
    tiebreakers = sorted(
        value_columns,
        key=lambda name: (name != "customer_id", name not in SUMMARY_COLUMNS, name),
    )
    order_by = [F.desc("version"), *map(F.asc_nulls_last, tiebreakers)]
    candidates = Scope(scope.days).restrict(parse_submissions(staged))
    return scope.restrict(
        top_n_per_group(candidates, SUBMISSION_KEY, order_by, 1, "place")
    )


def load_manual_kpis(
    store: Store,
    staged: DataFrame,
    scope: Scope | None = None,
    run_id: str | None = None,
) -> None:
    """Overwrite the manual KPIs for `scope`, which defaults to yesterday."""
    scope = scope or Scope.yesterday()
    with logged_job(store, "MANUAL_KPIS", run_id) as job:
        kpis = get_latest_submissions(staged, scope).selectExpr(
            "*", *(f"0L AS {name}" for name in PLACEHOLDER_COLUMNS)
        )
        kpis = kpis.withColumn("au_created_date", job.stamp)
        counts = scope.replace_slice(job, MANUAL_KPIS, kpis)
        job.log(
            "Inserted the hand-entered KPIs", INSERT, MANUAL_KPIS, counts["inserted"]
        )


def kpi_manual_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load manual KPIs for all days and return the table's summary columns."""
    store = Store.scratch(spark)
    load_manual_kpis(store, Inputs(spark, data_dir).table("manual_kpi_stg"), Scope())
    return store.read(MANUAL_KPIS).select(*SUMMARY_COLUMNS)


def kpi_manual_newest_file_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from each submission's latest file, since a file can contain multiple customers."""
    submissions = parse_submissions(Inputs(spark, data_dir).table("manual_kpi_stg"))
    versions = (
        submissions.select(*SUBMISSION_KEY, "version")
        .distinct()
        .groupBy(*SUBMISSION_KEY)
    )
    latest_versions = versions.agg(
        F.max("version").alias("version"), F.count("*").alias("versions")
    )
    latest_rows = Lookup(latest_versions, [*SUBMISSION_KEY, "version"]).join_onto(
        submissions
    )
    measures = ["current_units", "in_units", "out_units"]
    return latest_rows.select(
        "report_date", "filename", *ACCOUNT_KEY, *measures, "versions"
    )
