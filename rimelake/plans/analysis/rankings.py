"""Sorting and ranking queries for orders, movements and items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimelake.functions.numbers import total
from rimelake.operators.frames import union_all
from rimelake.operators.ranking import (
    get_top_bottom_candidates,
    add_row_numbers,
    rank_rows,
    top_n_per_group,
)
from rimelake.plans.kpi.movements import (
    ORDER,
    STORAGE,
    customer_id_or_default,
    select_dated_movements,
)
from rimelake.plans.kpi.orders import ORDER_KEY
from rimelake.sources.schemas import ACCOUNT_KEY, SITE_KEY, TOTAL, columns_ddl
from rimelake.sources.store import Store, Table
from rimelake.sources.tables import Inputs

ORDERS_BY_WEIGHT = Table(
    "orders_by_weight",
    f"sort_pos bigint, {columns_ddl(SITE_KEY, 'string')}, hdr_internal_id bigint, gross_weight {TOTAL}",
)


def compute_order_totals(movements_df: DataFrame, measure: str) -> DataFrame:
    """Sum `measure` per order. The total is null if all of the order's values are null."""
    shipments_df = movements_df.filter(
        (F.col("ref_type") == ORDER) & F.col("hdr_internal_id").isNotNull()
    )
    return shipments_df.groupBy(*ORDER_KEY).agg(F.sum(measure).alias(measure))


def export_orders_by_weight(store: Store, movements_df: DataFrame) -> None:
    """Write all orders by descending weight. The output is globally sorted when read in file name order."""
    order_by = [F.desc_nulls_last("gross_weight"), *ORDER_KEY]
    numbered_df = add_row_numbers(
        compute_order_totals(movements_df, "gross_weight"), [], order_by, "sort_pos"
    )
    with store.transaction() as transaction:
        transaction.replace(ORDERS_BY_WEIGHT, numbered_df)


def _read_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("inventory_consolidated")


def order_global_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the orders of all sites sorted by weight, and return them with their sort positions."""
    store = Store.scratch(spark)
    export_orders_by_weight(store, _read_movements(spark, data_dir))
    return store.read(ORDERS_BY_WEIGHT)


def order_size_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's rank, dense rank and position within its site, by ascending units."""
    ranked_df = rank_rows(
        compute_order_totals(_read_movements(spark, data_dir), "units"),
        SITE_KEY,
        "units",
        ["hdr_internal_id"],
    )
    return ranked_df.withColumnsRenamed(
        {name: f"size_{name}" for name in ("rank", "dense_rank", "position")}
    )


def movement_top_bottom(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top ('head') and bottom ('tail') `count` movements of each type by units."""
    tie_breakers = [*ACCOUNT_KEY, "item_id", "actual_rcpt_ship_date"]
    candidates_df = get_top_bottom_candidates(
        _read_movements(spark, data_dir), ["ref_type"], "units", count
    )
    sort_orders = {
        "head": [F.desc("units"), *map(F.asc_nulls_last, tie_breakers)],
        "tail": [F.asc("units"), *map(F.desc_nulls_first, tie_breakers)],
    }
    top_bottom_df = union_all(
        top_n_per_group(
            candidates_df, ["ref_type"], order_by, count, "place"
        ).withColumn("list_end", F.lit(label))
        for label, order_by in sort_orders.items()
    )
    return top_bottom_df.select("ref_type", "list_end", "place", *tie_breakers, "units")


def items_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's distinct items, numbered by first occurrence."""
    movements_df = _read_movements(spark, data_dir).dropna(
        subset=["item_id", "actual_rcpt_ship_date"]
    )
    # Group by type first so the large aggregation uses fixed-width values and avoids a sort-based aggregate.
    type_stats_df = movements_df.groupBy(
        *SITE_KEY, customer_id_or_default(), "item_id", "ref_type"
    ).agg(F.min("actual_rcpt_ship_date").alias("seen"), F.count("*").alias("rows"))
    items_df = type_stats_df.groupBy(*ACCOUNT_KEY, "item_id").agg(
        F.min("seen").alias("first_seen"),
        F.min_by("ref_type", F.struct("seen", F.isnull("ref_type"), "ref_type")).alias(
            "first_ref_type"
        ),
        F.sum("rows").alias("occurrences"),
    )
    numbered_df = add_row_numbers(
        items_df, ACCOUNT_KEY, ["first_seen", "item_id"], "seen_order"
    )
    return numbered_df.select(
        *ACCOUNT_KEY,
        "item_id",
        "first_seen",
        "first_ref_type",
        "seen_order",
        "occurrences",
    )


def stock_rising_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of successive stock dates between which an account's units increased."""
    stock_df = select_dated_movements(_read_movements(spark, data_dir), STORAGE)
    from_day = F.col("report_date").alias("from_day")
    daily_stock_df = stock_df.groupBy(
        *SITE_KEY, customer_id_or_default(), from_day
    ).agg(total("units").alias("from_units"))
    account_window = Window.partitionBy(*ACCOUNT_KEY).orderBy("from_day")
    pairs_df = daily_stock_df.select(
        *ACCOUNT_KEY,
        "from_day",
        F.lead("from_day").over(account_window).alias("to_day"),
        "from_units",
        F.lead("from_units").over(account_window).alias("to_units"),
    )
    return pairs_df.filter(F.col("to_units") > F.col("from_units"))
