"""Schema and merge logic for the KPI table shared by the system KPI, metric and dock jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.operators.merge import merge_into, upsert
from rimelake.plans.job_log import Job
from rimelake.plans.kpi.manual import DOCK_MEASURES
from rimelake.plans.kpi.measures import (
    HEADLINE_MEASURES,
    PICK_MEASURES,
    get_measure_type,
)
from rimelake.plans.kpi.movements import NO_CUSTOMER
from rimelake.plans.scope import Scope
from rimelake.session import materialize
from rimelake.sources.schemas import ACCOUNT_KEY, ACCOUNT_DAY_KEY, TOTAL, columns_ddl
from rimelake.sources.store import Table

KPI_KEY = [*ACCOUNT_DAY_KEY, "sap_customer_id"]

# Columns derived from orders and adjustments rather than by the system KPI job.
METRIC_TYPES = {
    "out_cut_units": "double",
    "avg_lead_time": "double",
    "total_adjusted_units_plus": TOTAL,
    "total_adjusted_units_minus": TOTAL,
    "total_adjusted_units": TOTAL,
    "total_amc_out_cut_units": "double",
    "amc_adjusted_units_plus": TOTAL,
    "amc_adjusted_units_minus": TOTAL,
    "total_amc_adjusted_units": TOTAL,
}

# Dock measures are stored as one struct per direction, which other jobs pass through unchanged.
DOCK_COLUMNS = {"IN": "in_dock", "OUT": "out_dock"}
_DOCK_FIELDS = [
    f"{name} {'double' if name.endswith('_time') else 'bigint'}"
    for name in DOCK_MEASURES
]
_DOCK_TYPE = f"struct<{', '.join(_DOCK_FIELDS)}>"

KPI_TABLE = Table(
    "customer_kpis",
    f"""report_date date, {columns_ddl([*ACCOUNT_KEY, "sap_customer_id"], "string")},
    {", ".join(f"{name} {get_measure_type(name)}" for name in HEADLINE_MEASURES + PICK_MEASURES)},
    current_pallet_capacity bigint, {", ".join(f"{name} {data_type}" for name, data_type in METRIC_TYPES.items())},
    {columns_ddl(DOCK_COLUMNS.values(), _DOCK_TYPE)}, creator_id string, create_date timestamp_ntz, created_run string,
    last_updater_id string, last_update_date timestamp_ntz, updated_run string""",
    partition_by=("report_date",),
)

_KPI_COLUMNS = [
    *HEADLINE_MEASURES,
    *PICK_MEASURES,
    "current_pallet_capacity",
    *METRIC_TYPES,
    *DOCK_COLUMNS.values(),
]

SYSTEM_USER = "SYSTEM"


def with_billing_ids(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Expand each row to one row per billing ID of its account, dropping accounts not in `customers`."""
    billing_ids = customers.select(*ACCOUNT_KEY, "sap_customer_id").fillna(
        NO_CUSTOMER, ["sap_customer_id"]
    )
    return df.join(billing_ids.distinct(), ACCOUNT_KEY)


def merge_kpis(
    job: Job,
    source: DataFrame,
    only_if: Mapping[str, str] | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Upsert the `source` rows computed for `scope` into the KPI table and return them.

    Matched rows keep their creation audit columns and any column that `source` does not set. If
    `scope.withdraws` is true, the KPI columns present in `source` are first set to null in all target
    rows in scope, and unmatched rows left with no KPI values are deleted.
    """
    user = F.lit(SYSTEM_USER)
    run_id = F.lit(job.run_id)
    create_audit = {"creator_id": user, "create_date": job.stamp, "created_run": run_id}
    update_audit = {
        "last_updater_id": user,
        "last_update_date": job.stamp,
        "updated_run": run_id,
    }
    merge_fn = partial(
        upsert, keys=KPI_KEY, insert_only=list(create_audit), only_if=only_if
    )
    transaction, source = job.transaction, source.withColumns(
        create_audit | update_audit
    )
    if not scope.withdraws:
        return merge_into(transaction, KPI_TABLE, source, merge_fn)

    source, partitions = materialize(source), scope.folders(transaction, KPI_TABLE)
    target = transaction.read(KPI_TABLE, partitions)
    cleared = _clear_kpi_columns(
        scope.restrict(target),
        [name for name in _KPI_COLUMNS if name in source.columns],
        update_audit,
    )
    merged = merge_fn(
        cleared.withColumn("matched", F.lit(False)),
        source.withColumn("matched", F.lit(True)),
    )
    retained = merged.filter(F.col("matched") | _any_not_null(_KPI_COLUMNS)).drop(
        "matched"
    )
    transaction.replace(
        KPI_TABLE, retained.unionByName(scope.other_sites(target)), partitions
    )
    return source


def _clear_kpi_columns(
    df: DataFrame, columns: Sequence[str], audit_columns: Mapping[str, Column]
) -> DataFrame:
    """Set `columns` to null and update the audit columns of rows where any of them had a value."""
    audit_updates = {
        name: F.when(_any_not_null(columns), value).otherwise(F.col(name))
        for name, value in audit_columns.items()
    }
    return df.withColumns(
        audit_updates
        | {name: F.lit(None).cast(df.schema[name].dataType) for name in columns}
    )


def _any_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NOT NULL" for name in columns))
