"""Filters and date expressions for the stock movements used in KPIs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions.numbers import total
from rimelake.plans.scope import Scope

STORAGE = "STORAGE"
ORDER = "ORDER"
RECEIPT = "RECEIPT"
ADJUSTMENT_IN = "ADJUSTMENT IN"
ADJUSTMENT_OUT = "ADJUSTMENT OUT"

# Sentinel for a missing customer or billing ID. Also marks site total rows in the KPI table.
NO_CUSTOMER = "-"


def movement_day() -> Column:
    """Return a movement's event date, as opposed to the date it was reported."""
    return F.col("actual_rcpt_ship_date").cast("date")


def is_late() -> Column:
    """Return whether a movement was reported after its event date, or false if either date is null."""
    return F.coalesce(F.col("report_date") > movement_day(), F.lit(False))


def customer_id_or_default() -> Column:
    return F.coalesce("customer_id", F.lit(NO_CUSTOMER)).alias("customer_id")


def select_dated_movements(
    movements: DataFrame, *ref_types: str, scope: Scope = Scope()
) -> DataFrame:
    """Select movements of the given types with a non-null event time, using the event date as `report_date`."""
    dated = movements.filter(
        F.col("ref_type").isin(*ref_types) & F.col("actual_rcpt_ship_date").isNotNull()
    )
    return scope.restrict(dated.withColumn("report_date", movement_day()))


def filter_kpi_movements(movements: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Return the storage, order and receipt movements not flagged for exclusion from system KPIs."""
    unflagged = movements.filter(F.col("kpi_exclude_flag").isNull())
    return select_dated_movements(unflagged, STORAGE, ORDER, RECEIPT, scope=scope)


def unit_totals() -> list[Column]:
    """Return aggregate expressions for units in stock, shipped and received."""
    ref_types = {"current_units": STORAGE, "out_units": ORDER, "in_units": RECEIPT}
    return [
        total("units", F.col("ref_type") == ref_type).alias(name)
        for name, ref_type in ref_types.items()
    ]
