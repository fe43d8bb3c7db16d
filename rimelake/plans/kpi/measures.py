"""Daily stock, outbound and inbound measures per customer, with a total row per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.plans.kpi.movements import (
    NO_CUSTOMER,
    ORDER,
    RECEIPT,
    STORAGE,
    filter_kpi_movements,
)
from rimelake.sources.schemas import ACCOUNT_DAY_KEY, SITE_DAY_KEY, TOTAL
from rimelake.sources.tables import Inputs

PALLET_COUNT_EXPR = (
    "nvl(receipt_pallet_count_calc, 0) + nvl(mixed_pallet_count_calc, 0)"
)
OCCUPANCY_COUNT_EXPR = (
    "nvl(receipt_occupancy_count_calc, 0) + nvl(mixed_occupancy_count_calc, 0)"
)
_CASE_PICKS_EXPR = "nvl(legacy_billing_case_pick_calc, 0)"

# Measure name -> (movement type, SQL expression to sum).
SUM_MEASURES = {
    "current_units": (STORAGE, "units"),
    "current_net_weight": (STORAGE, "net_weight"),
    "current_gross_weight": (STORAGE, "gross_weight"),
    "current_volume": (STORAGE, "volume"),
    "current_pallets": (STORAGE, PALLET_COUNT_EXPR),
    "current_pallet_occupancy": (STORAGE, OCCUPANCY_COUNT_EXPR),
    "out_units": (ORDER, "units"),
    "out_net_weight": (ORDER, "net_weight"),
    "out_gross_weight": (ORDER, "gross_weight"),
    "out_catch_weight": (ORDER, "catch_weight"),
    "out_volume": (ORDER, "volume"),
    "out_pallets": (ORDER, PALLET_COUNT_EXPR),
    "out_unit_pick_units": (
        ORDER,
        "if(mixed_pallet_count_calc IS NOT NULL, units, NULL)",
    ),
    "out_receipt_case_pick_calc": (ORDER, "legacy_receipt_case_pick_calc"),
    "out_billing_case_pick_calc": (ORDER, _CASE_PICKS_EXPR),
    "out_casepick_unit_qty": (ORDER, _CASE_PICKS_EXPR),
    "out_casepick_pallets": (
        ORDER,
        f"if({_CASE_PICKS_EXPR} != 0, {PALLET_COUNT_EXPR}, NULL)",
    ),
    "out_palpick_unit_qty": (ORDER, f"nvl(units, 0) - {_CASE_PICKS_EXPR}"),
    "out_palpick_pallets": (
        ORDER,
        f"if({_CASE_PICKS_EXPR} = 0, {PALLET_COUNT_EXPR}, NULL)",
    ),
    "out_total_lpns": (ORDER, "lpn_count_calc"),
    "in_units": (RECEIPT, "units"),
    "in_net_weight": (RECEIPT, "net_weight"),
    "in_gross_weight": (RECEIPT, "gross_weight"),
    "in_catch_weight": (RECEIPT, "catch_weight"),
    "in_volume": (RECEIPT, "volume"),
    "in_pallets": (RECEIPT, PALLET_COUNT_EXPR),
}

# Sums that are rounded to whole pallets.
ROUNDED_MEASURES = {"current_pallets", "out_pallets", "in_pallets"}

# Measure name -> (movement type, column whose distinct values are counted).
DISTINCT_COUNT_MEASURES = {
    "item_count": (STORAGE, "item_id"),
    "whse_lot_count": (STORAGE, "whse_lot_number"),
    "out_total_orders": (ORDER, "hdr_internal_id"),
    "in_total_receipts": (RECEIPT, "hdr_internal_id"),
}

# Movements have no weight breakdown by case pick and pallet pick, so these are always 0.
PLACEHOLDER_MEASURES = [
    "out_casepick_catch_qty",
    "out_casepick_gross_weight",
    "out_palpick_catch_qty",
    "out_palpick_gross_weight",
]

HEADLINE_MEASURES = [
    "current_units",
    "current_net_weight",
    "current_gross_weight",
    "current_volume",
    "current_pallets",
    "current_pallet_occupancy",
    "item_count",
    "whse_lot_count",
    "out_units",
    "out_net_weight",
    "out_gross_weight",
    "out_catch_weight",
    "out_volume",
    "out_total_orders",
    "out_pallets",
    "in_units",
    "in_net_weight",
    "in_gross_weight",
    "in_catch_weight",
    "in_volume",
    "in_total_receipts",
    "in_pallets",
]

PICK_MEASURES = [
    "out_unit_pick_units",
    "out_receipt_case_pick_calc",
    "out_billing_case_pick_calc",
    "out_casepick_unit_qty",
    "out_casepick_pallets",
    "out_palpick_unit_qty",
    "out_palpick_pallets",
    "out_total_lpns",
    *PLACEHOLDER_MEASURES,
]

# Rollup levels. Including the level in the grouping key distinguishes groups without relying on nulls.
_CUSTOMER, _NO_CUSTOMER, _SITE_TOTAL = range(3)
_GROUP_KEY = [*ACCOUNT_DAY_KEY, "level"]


def get_measure_type(name: str) -> str:
    return (
        "bigint"
        if name in ROUNDED_MEASURES or name in DISTINCT_COUNT_MEASURES
        else TOTAL
    )


def aggregate_daily_measures(
    movements: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Aggregate `measures` by day, site and customer, plus daily site totals (`is_total`, null customer).

    A single rollup with four distinct counts would expand each wide input row tenfold. Instead, sums
    and distinct counts are aggregated separately. The counts use narrow rows shuffled by ID to avoid
    skew from large sites. Both results are partitioned by the grouping key, so joining them needs
    no extra shuffle.
    """
    sum_exprs = [
        _sum_measure(name) for name in measures if name not in DISTINCT_COUNT_MEASURES
    ]
    aggregated = _expand_rollup_levels(movements).groupBy(*_GROUP_KEY).agg(*sum_exprs)
    count_measures = [name for name in measures if name in DISTINCT_COUNT_MEASURES]
    if count_measures:
        aggregated = aggregated.join(
            _aggregate_distinct_counts(movements, count_measures), _GROUP_KEY, "left"
        ).fillna(0, count_measures)
    customer_id = F.when(F.col("level") == _CUSTOMER, F.col("customer_id")).alias(
        "customer_id"
    )
    return aggregated.select(
        *SITE_DAY_KEY,
        customer_id,
        (F.col("level") == _SITE_TOTAL).alias("is_total"),
        *measures,
    )


def label_site_totals(aggregated: DataFrame) -> DataFrame:
    """Label site totals as customer '-'. Movements with a null or '-' customer count only toward these totals."""
    filtered = aggregated.filter(
        F.col("is_total") | (F.col("customer_id") != NO_CUSTOMER)
    )
    return filtered.fillna(NO_CUSTOMER, ["customer_id"]).drop("is_total")


def counted_id(name: str) -> Column:
    """Return the ID counted by the distinct count measure `name`, or null for other movement types."""
    ref_type, column = DISTINCT_COUNT_MEASURES[name]
    return F.when(F.col("ref_type") == ref_type, F.col(column).cast("string"))


def _expand_rollup_levels(df: DataFrame) -> DataFrame:
    """Explode each row into a customer-level row and a site-total row."""
    customer_level = F.when(F.isnull("customer_id"), _NO_CUSTOMER).otherwise(_CUSTOMER)
    expanded = df.withColumn(
        "level", F.explode(F.array(customer_level, F.lit(_SITE_TOTAL)))
    )
    return expanded.withColumn(
        "customer_id",
        F.when(F.col("level") == _CUSTOMER, F.col("customer_id")).otherwise(""),
    )


def _sum_measure(name: str) -> Column:
    if name in PLACEHOLDER_MEASURES:
        return F.lit(0).cast(TOTAL).alias(name)
    ref_type, amount_expr = SUM_MEASURES[name]
    value = F.expr(f"nvl(sum({amount_expr}) FILTER (WHERE ref_type = '{ref_type}'), 0)")
    return (
        (F.round(value) if name in ROUNDED_MEASURES else value)
        .cast(get_measure_type(name))
        .alias(name)
    )


def _aggregate_distinct_counts(movements: DataFrame, measures: list[str]) -> DataFrame:
    ids = movements.select(
        *ACCOUNT_DAY_KEY,
        F.posexplode(F.array(*map(counted_id, measures))).alias("count_no", "id"),
    )
    distinct_ids = _expand_rollup_levels(ids.filter(F.col("id").isNotNull())).distinct()
    count_exprs = [
        F.count_if(F.col("count_no") == index).alias(name)
        for index, name in enumerate(measures)
    ]
    return distinct_ids.groupBy(*_GROUP_KEY).agg(*count_exprs)


def kpi_site_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer rows and site totals, with `is_total` distinguishing totals from null customers."""
    movements = filter_kpi_movements(
        Inputs(spark, data_dir).table("inventory_consolidated")
    )
    measures = [
        "current_units",
        "out_units",
        "in_units",
        "item_count",
        "out_total_orders",
    ]
    return aggregate_daily_measures(movements, measures)


def kpi_outbound_pick_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily outbound volume split into case picks and full-pallet picks, with site totals."""
    movements = filter_kpi_movements(
        Inputs(spark, data_dir).table("inventory_consolidated")
    )
    return label_site_totals(
        aggregate_daily_measures(
            movements.filter(F.col("ref_type") == ORDER), PICK_MEASURES
        )
    )
