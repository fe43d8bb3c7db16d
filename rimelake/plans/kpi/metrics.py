"""Stage the five order and adjustment metrics in a long-format table and merge them into the KPI table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.operators.frames import union_all
from rimelake.plans.job_log import INSERT, JOB_LOG, MERGE, logged_job, new_run_id
from rimelake.plans.kpi.adjustments import (
    OVERALL_UNITS_COLUMNS,
    compute_adjustment_metrics,
    overall_units,
)
from rimelake.plans.kpi.kpi_table import (
    KPI_KEY,
    KPI_TABLE,
    METRIC_TYPES,
    merge_kpis,
    with_billing_ids,
)
from rimelake.plans.kpi.movements import NO_CUSTOMER
from rimelake.plans.kpi.orders import ALL_CUTS, AMC_CUTS, compute_order_metrics
from rimelake.plans.kpi.system import merge_system_kpis
from rimelake.plans.parallel import run_in_parallel
from rimelake.plans.scope import Scope
from rimelake.sources.schemas import ACCOUNT_KEY, ACCOUNT_DAY_KEY, columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs


@dataclass(frozen=True)
class Metric:
    """A metric's staging label, the KPI columns it writes, and a SQL predicate for whether a row contains it."""

    label: str
    columns: tuple[str, ...]
    exists_if: str
    has_site_total: bool = False


METRICS = [
    Metric("OUTCUTS", ("out_cut_units",), "out_cut_units IS NOT NULL"),
    Metric("AVGLEADTIME", ("avg_lead_time",), "order_count > 0"),
    Metric(
        "TOTALADJUSTMENTS",
        (
            "total_adjusted_units_plus",
            "total_adjusted_units_minus",
            "total_adjusted_units",
        ),
        "total_adjusted_units IS NOT NULL",
        has_site_total=True,
    ),
    Metric(
        "AMCOUTCUTS",
        ("total_amc_out_cut_units",),
        "total_amc_out_cut_units IS NOT NULL",
        has_site_total=True,
    ),
    Metric(
        "TOTALAMCADJUSTMENTS",
        (
            "amc_adjusted_units_plus",
            "amc_adjusted_units_minus",
            "total_amc_adjusted_units",
        ),
        "total_amc_adjusted_units IS NOT NULL",
        has_site_total=True,
    ),
]

METRIC_LABEL_COLUMN = "metrics_calculated_for"
STAGED_METRIC_COLUMNS = [
    name for name in METRIC_TYPES if name not in OVERALL_UNITS_COLUMNS
]

# Job log consumers identify the staging job and its table by these names.
STAGING_JOB = "PROC_CUSTKPI_SYS_MERGE_STG"
METRIC_STAGING = Table(
    "cust_kpi_new_merge_staging",
    f"""report_date date, {columns_ddl([*ACCOUNT_KEY, METRIC_LABEL_COLUMN], "string")},
    {", ".join(f"{name} {METRIC_TYPES[name]}" for name in STAGED_METRIC_COLUMNS)}""",
    partition_by=("report_date",),
)


def compute_metrics(
    inputs: Inputs, scope: Scope, movements: DataFrame | None = None
) -> DataFrame:
    """Compute one row per day, account and metric. Order metrics share one join, as do adjustment metrics.

    Pass `movements` to reuse a DataFrame of the movements that occurred within `scope`.
    """
    order_inputs = (
        inputs
        if movements is None
        else inputs.replacing(inventory_consolidated=movements)
    )
    order_metrics = compute_order_metrics(order_inputs, scope, [ALL_CUTS, AMC_CUTS])
    wide = union_all(
        [
            order_metrics,
            compute_adjustment_metrics(inputs, list(OVERALL_UNITS_COLUMNS), scope),
        ]
    )
    labels = F.array(
        *(F.when(F.expr(metric.exists_if), metric.label) for metric in METRICS)
    )
    metric_values = {
        name: F.when(F.col(METRIC_LABEL_COLUMN) == metric.label, F.col(name))
        for metric in METRICS
        for name in metric.columns
    }
    return (
        wide.withColumn(METRIC_LABEL_COLUMN, F.explode(labels))
        .dropna(subset=METRIC_LABEL_COLUMN)
        .withColumns(metric_values)
    )


def stage_metrics(
    store: Store,
    inputs: Inputs,
    scope: Scope,
    run_id: str | None = None,
    movements: DataFrame | None = None,
) -> None:
    """Overwrite the staged metrics for `scope`."""
    with logged_job(store, STAGING_JOB, run_id) as job:
        label_filters = {
            metric.label: F.col(METRIC_LABEL_COLUMN) == metric.label
            for metric in METRICS
        }
        counts = scope.replace_slice(
            job,
            METRIC_STAGING,
            compute_metrics(inputs, scope, movements),
            label_filters,
        )
        for label in label_filters:
            job.log(f"Staged {label}", INSERT, METRIC_STAGING, counts[label], label)


def pivot_metrics(staged: DataFrame) -> DataFrame:
    """Pivot staged metrics to one row per day and account, with a presence flag for each metric label.

    For metrics with site totals, customer '-' holds the sum of all staged rows for the site.
    """
    has_site_total = F.col(METRIC_LABEL_COLUMN).isin(
        [metric.label for metric in METRICS if metric.has_site_total]
    )
    customer_and_total_ids = F.array_distinct(
        F.array("customer_id", F.lit(NO_CUSTOMER))
    )
    rollup_ids = F.when(has_site_total, customer_and_total_ids).otherwise(
        F.array("customer_id")
    )
    df = staged.withColumns(
        {name: overall_units(name) for name in OVERALL_UNITS_COLUMNS}
    )
    df = df.withColumn("customer_id", F.explode(rollup_ids))

    aggregates = []
    for metric in METRICS:
        aggregates.append(
            F.bool_or(F.col(METRIC_LABEL_COLUMN) == metric.label).alias(metric.label)
        )
        for name in metric.columns:
            value = (
                F.sum(F.col(name).cast("decimal(38,14)"))
                if metric.has_site_total
                else F.max(name)
            )
            aggregates.append(value.cast(METRIC_TYPES[name]).alias(name))
    return df.groupBy(*ACCOUNT_DAY_KEY).agg(*aggregates)


def merge_staged_metrics(
    store: Store, customers: DataFrame, scope: Scope, run_id: str | None = None
) -> None:
    """Merge staged metrics for `scope` into the KPI table in one pass. Each metric updates only its own columns."""
    with logged_job(store, "METRIC_MERGE", run_id) as job:
        staged = scope.restrict(job.transaction.read(METRIC_STAGING))
        update_conditions = {
            name: metric.label for metric in METRICS for name in metric.columns
        }
        merged = merge_kpis(
            job,
            with_billing_ids(pivot_metrics(staged), customers),
            update_conditions,
            scope,
        )
        counts = merged.select(
            *(F.count_if(metric.label) for metric in METRICS)
        ).first()
        for metric, row_count in zip(METRICS, counts):
            job.log(f"Merged {metric.label}", MERGE, KPI_TABLE, row_count, metric.label)


def merge_metrics(
    store: Store, inputs: Inputs, scope: Scope, run_id: str | None = None
) -> None:
    """Reload the staging table for `scope`, then merge it into the KPI table."""
    run_id = run_id or new_run_id()
    stage_metrics(store, inputs, scope, run_id)
    merge_staged_metrics(store, inputs.table("customerinfo"), scope, run_id)


def build_kpi_table(
    store: Store,
    inputs: Inputs,
    scope: Scope,
    run_id: str | None = None,
    movements: DataFrame | None = None,
) -> None:
    """Merge the system KPIs and then the five metrics for `scope` into the KPI table."""
    run_id = run_id or new_run_id()
    movements = (
        inputs.table("inventory_consolidated") if movements is None else movements
    )
    customers = inputs.table("customerinfo")
    facilities = inputs.table("facilityinfo")
    steps = {
        "system KPIs": lambda: merge_system_kpis(
            store, movements, customers, facilities, scope, run_id
        ),
        "metric staging": lambda: stage_metrics(
            store, inputs, scope, run_id, movements
        ),
    }
    run_in_parallel(store.spark, steps)
    merge_staged_metrics(store, customers, scope, run_id)


def kpi_metric_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage metrics for all days and sites and return the staging table, one row per account, day and metric."""
    store = Store.scratch(spark)
    stage_metrics(store, Inputs(spark, data_dir), Scope())
    return store.read(METRIC_STAGING)


def kpi_metric_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPI table after merging the five metrics into the system KPIs."""
    store = Store.scratch(spark)
    build_kpi_table(store, Inputs(spark, data_dir), Scope())
    system_columns = [
        "current_units",
        "in_units",
        "out_units",
        "current_pallet_capacity",
    ]
    return store.read(KPI_TABLE).select(*KPI_KEY, *system_columns, *METRIC_TYPES)


def kpi_job_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staging job twice and return the job log. The rerun deletes the rows inserted by the first run."""
    store = Store.scratch(spark)
    for run_id in ("1", "2"):
        stage_metrics(store, Inputs(spark, data_dir), Scope(), run_id)
    log = store.read(JOB_LOG).drop("logged_at")
    return log.withColumn("run_id", F.col("run_id").cast("int")).withColumnRenamed(
        "run_id", "run_no"
    )
