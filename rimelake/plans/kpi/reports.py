"""Customer reports that combine KPI tables from multiple sources."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions.numbers import total
from rimelake.operators.frames import union_all
from rimelake.plans.job_log import INSERT, logged_job
from rimelake.plans.kpi.feeds import read_latest_feeds
from rimelake.plans.kpi.kpi_table import KPI_TABLE
from rimelake.plans.kpi.manual import (
    MANUAL_KPIS,
    PLACEHOLDER_COLUMNS,
    get_latest_submissions,
    load_manual_kpis,
)
from rimelake.plans.kpi.metrics import build_kpi_table
from rimelake.plans.kpi.movements import NO_CUSTOMER, filter_kpi_movements, unit_totals
from rimelake.plans.parallel import run_in_parallel
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_KEY, ACCOUNT_DAY_KEY, TOTAL, columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

COMPARED_UNIT_MEASURES = ["current_units", "in_units", "out_units"]
_COMPARISON_COLUMNS = [
    f"{source}_{name}"
    for name in COMPARED_UNIT_MEASURES
    for source in ("system", "manual")
]

SYSTEM_MANUAL_REPORT = Table(
    "system_manual_report",
    f"""report_date date, {columns_ddl([*ACCOUNT_KEY, "origin"], "string")},
    {columns_ddl([*_COMPARISON_COLUMNS, "out_units_gap"], TOTAL)}""",
    partition_by=("report_date",),
)

# Measures in the customer report. All are additive within a single source.
REPORT_MEASURES = [
    "current_units",
    "current_gross_weight",
    "current_pallets",
    "current_pallet_occupancy",
    "in_units",
    "in_gross_weight",
    "in_pallets",
    "in_total_receipts",
    "out_units",
    "out_gross_weight",
    "out_pallets",
    "out_total_orders",
    "out_cut_units",
    "total_amc_out_cut_units",
    "total_adjusted_units",
    "total_amc_adjusted_units",
    "leased_pallet_places",
    "service_units",
]

CUSTOMER_REPORT = Table(
    "customer_report",
    f"""report_date date, {columns_ddl([*ACCOUNT_KEY, "sources"], "string")}, {columns_ddl(REPORT_MEASURES, TOTAL)},
    avg_lead_time double, fill_rate double, disputed_figures int""",
    partition_by=("report_date",),
)


def compare_system_and_manual(inputs: Inputs, scope: Scope = Scope()) -> DataFrame:
    """Compare system and manually entered unit totals per day and customer."""
    movements = filter_kpi_movements(inputs.table("inventory_consolidated"), scope)
    customer_totals = (
        movements.filter(F.col("customer_id") != NO_CUSTOMER)
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*unit_totals())
    )
    matched_totals = customer_totals.join(
        inputs.table("customerinfo").select(*ACCOUNT_KEY).distinct(), ACCOUNT_KEY
    )
    system_kpis = matched_totals.withColumnsRenamed(
        {name: f"system_{name}" for name in COMPARED_UNIT_MEASURES}
    )

    submissions = get_latest_submissions(inputs.table("manual_kpi_stg"), scope).dropna(
        subset=ACCOUNT_KEY
    )
    manual_totals = [
        total(name).alias(f"manual_{name}") for name in COMPARED_UNIT_MEASURES
    ]
    manual_kpis = submissions.groupBy(*ACCOUNT_DAY_KEY).agg(*manual_totals)

    system_out = F.col("system_out_units")
    manual_out = F.col("manual_out_units")
    origin = (
        F.when(manual_out.isNull(), "system")
        .when(system_out.isNull(), "manual")
        .otherwise("both")
    )
    joined = system_kpis.join(manual_kpis, ACCOUNT_DAY_KEY, "full_outer")
    return joined.withColumns(
        {"origin": origin, "out_units_gap": manual_out - system_out}
    )


def assemble_report(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Combine KPI tables, given in priority order, into one row per day and customer.

    Each measure takes the first non-null value across sources, so lower-priority sources fill gaps
    without double counting. The `sources` column lists the sources with data for that day and customer,
    and `disputed_figures` counts the measures with conflicting values. `fill_rate` is the share of
    ordered units that were shipped. Site totals and rows with null key columns are excluded.
    """
    measures = [*REPORT_MEASURES, "avg_lead_time"]
    combined = union_all(
        _select_report_measures(df, measures).withColumn("trust", F.lit(rank))
        for rank, df in enumerate(sources.values())
    )
    sums = [F.sum(name).alias(name) for name in REPORT_MEASURES]
    per_source = combined.groupBy(*ACCOUNT_DAY_KEY, "trust").agg(
        *sums, F.avg("avg_lead_time").alias("avg_lead_time")
    )
    priority = F.col("trust")
    source_names = [
        F.when(F.bool_or(priority == rank), name) for rank, name in enumerate(sources)
    ]
    conflict_flags = [
        F.zeroifnull((F.min(name) != F.max(name)).cast("int")) for name in measures
    ]
    report = per_source.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.concat_ws(", ", *source_names).alias("sources"),
        sum(conflict_flags).alias("disputed_figures"),
        *(
            F.min_by(name, F.when(F.col(name).isNotNull(), priority)).alias(name)
            for name in measures
        ),
    )
    shipped_units = F.col("out_units").cast("double")
    return report.withColumn(
        "fill_rate",
        F.try_divide(shipped_units, shipped_units + F.zeroifnull("out_cut_units")),
    )


def _select_report_measures(df: DataFrame, measures: list[str]) -> DataFrame:
    available_columns = set(df.columns)
    cast_exprs = [
        f"CAST({name if name in available_columns else 'NULL'} AS {TOTAL if name in REPORT_MEASURES else 'double'})"
        for name in measures
    ]
    customer_rows = df.dropna(subset=ACCOUNT_DAY_KEY).filter(
        F.col("customer_id") != NO_CUSTOMER
    )
    return customer_rows.selectExpr(*ACCOUNT_DAY_KEY, *cast_exprs).toDF(
        *ACCOUNT_DAY_KEY, *measures
    )


def write_system_manual_report(
    store: Store, inputs: Inputs, scope: Scope, run_id: str | None = None
) -> None:
    _write_report(
        store,
        SYSTEM_MANUAL_REPORT,
        compare_system_and_manual(inputs, scope),
        scope,
        run_id,
    )


def write_customer_report(
    store: Store,
    extra_sources: Mapping[str, DataFrame],
    scope: Scope,
    run_id: str | None = None,
) -> None:
    """Write the customer report from the stored system and manual KPIs and any extra KPI tables.

    Extra tables, such as those for customer-run systems or leased rooms, must have the day and account
    key columns and may have any subset of the report measures.
    """
    # The KPI table repeats a customer's measures for each billing id, so deduplicate before summing.
    system_kpis = store.read(KPI_TABLE)
    measures = [name for name in REPORT_MEASURES if name in system_kpis.columns]
    system_kpis = system_kpis.select(
        *ACCOUNT_DAY_KEY, *measures, "avg_lead_time", "last_update_date"
    )
    latest_kpis = system_kpis.groupBy(*ACCOUNT_DAY_KEY).agg(
        F.max_by(F.struct("*"), "last_update_date").alias("row")
    )
    sources = {
        "system": latest_kpis.select("row.*"),
        "manual": store.read(MANUAL_KPIS).drop(*PLACEHOLDER_COLUMNS),
    }
    scoped_sources = {
        name: scope.restrict(df) for name, df in {**sources, **extra_sources}.items()
    }
    _write_report(
        store, CUSTOMER_REPORT, assemble_report(scoped_sources), scope, run_id
    )


def _write_report(
    store: Store, table: Table, df: DataFrame, scope: Scope, run_id: str | None
) -> None:
    with logged_job(store, table.name.upper(), run_id) as job:
        counts = scope.replace_slice(job, table, df)
        job.log("Inserted the report rows", INSERT, table, counts["inserted"])


def kpi_system_manual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report comparing system KPIs with manually entered KPIs."""
    store = Store.scratch(spark)
    write_system_manual_report(store, Inputs(spark, data_dir), Scope())
    return store.read(SYSTEM_MANUAL_REPORT)


def kpi_five_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer report built from system KPIs, manual KPIs and the three extra feeds."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark)
    steps = {
        "system": lambda: build_kpi_table(store, inputs, Scope()),
        "manual": lambda: load_manual_kpis(
            store, inputs.table("manual_kpi_stg"), Scope()
        ),
    }
    run_in_parallel(spark, steps)
    write_customer_report(store, read_latest_feeds(inputs), Scope())
    return store.read(CUSTOMER_REPORT)
