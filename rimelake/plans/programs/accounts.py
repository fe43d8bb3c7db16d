"""Customer views of current pricing programs: rates, program lookup and committed space."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rimelake.functions import json_text
from rimelake.functions.numbers import exact_mean, parse_integer, parse_number, total
from rimelake.operators.frames import union_all
from rimelake.operators.joins import Lookup
from rimelake.plans.kpi.movements import NO_CUSTOMER, STORAGE, select_dated_movements
from rimelake.plans.programs.events import (
    ARRIVAL_ORDER,
    CUSTOMER,
    FACILITY,
    PROGRAM_ID,
    RATES,
    filter_valid_messages,
    validate_events,
    program_events,
)
from rimelake.plans.programs.upserts import get_latest_fields
from rimelake.session import materialize
from rimelake.sources.tables import Inputs

# Programs identify a customer by facility and customer number; the key has no source system.
SECONDARY_KEY = {FACILITY: "facility_id", CUSTOMER: "customer_id"}
CUSTOMER_KEY = list(SECONDARY_KEY.values())

COMMITMENT_FIELDS = [
    "program_status__c",
    "committed_unit_of_measure__c",
    "commitment__c",
]


def get_current_programs(events: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return one row per program with its customer key and the latest patched values of `fields` as strings."""
    names = [*SECONDARY_KEY, *fields]
    patches = filter_valid_messages(validate_events(events)).select(
        PROGRAM_ID, *ARRIVAL_ORDER, *(f"fields.{name}" for name in names)
    )
    latest_values = [
        F.max_by(name, F.when(F.col(name).isNotNull(), F.struct(*ARRIVAL_ORDER))).alias(
            name
        )
        for name in names
    ]
    text_columns = {name: json_text.as_text(F.col(name)) for name in names}
    return (
        patches.groupBy(PROGRAM_ID)
        .agg(*latest_values)
        .withColumns(text_columns)
        .withColumnsRenamed(SECONDARY_KEY)
    )


def get_stored_programs(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the same result as `get_current_programs`, using the documents stored by the patch stream."""
    text_columns = [
        F.col("fields")[name]["text"].alias(name) for name in (*SECONDARY_KEY, *fields)
    ]
    return documents.select(PROGRAM_ID, *text_columns).withColumnsRenamed(SECONDARY_KEY)


def join_customer_programs(programs: DataFrame, customers: DataFrame) -> DataFrame:
    """Left join known customers to their programs; a customer with none gets one row with null program columns."""
    known_customers = Lookup(
        customers.filter(F.col("customer_id") != NO_CUSTOMER)
        .select(*CUSTOMER_KEY)
        .distinct(),
        CUSTOMER_KEY,
    )
    programs = materialize(programs)
    # Union an anti join and a semi join to avoid skew: an outer join would put a large customer's programs in one task.
    unmatched_customers = known_customers.rows.join(
        programs.select(*CUSTOMER_KEY).distinct(), CUSTOMER_KEY, "left_anti"
    )
    return union_all(
        [unmatched_customers, known_customers.join_onto(programs, "left_semi")]
    )


def compare_commitment_to_occupancy(
    programs: DataFrame, movements: DataFrame
) -> DataFrame:
    """Compare the pallets committed in active programs with daily billed occupancy, per customer."""
    is_active = (F.col("program_status__c") == "Active") & (
        F.col("committed_unit_of_measure__c") == "Pallet"
    )
    active_programs = programs.filter(is_active).withColumn(
        "pallets", parse_integer(F.col("commitment__c"))
    )
    by_customer = active_programs.dropna(subset=[*CUSTOMER_KEY, "pallets"]).groupBy(
        *CUSTOMER_KEY
    )
    commitments = by_customer.agg(
        F.count("*").alias("programs"), F.sum("pallets").alias("committed")
    )

    stock_by_day = select_dated_movements(movements, STORAGE).groupBy(
        *CUSTOMER_KEY, "report_date"
    )
    daily_occupancy = stock_by_day.agg(
        total("billing_occupancy_count_calc").alias("used")
    )
    occupancy_by_customer = commitments.join(
        daily_occupancy, CUSTOMER_KEY, "left"
    ).groupBy(*commitments.columns)
    return occupancy_by_customer.agg(
        F.count("used").alias("stock_days"),
        F.count_if(F.col("used") > F.col("committed")).alias("days_over"),
        F.max("used").alias("peak_occupancy"),
        exact_mean("used").cast("double").alias("avg_occupancy"),
    )


def program_rates_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each program's current rates into one row per tier; a rate without tiers has `tier_pos` 0."""

    def parse_object_array(node: Column) -> Column:
        return F.transform(
            json_text.items(node),
            lambda item: json_text.object_to_map(item, lower_case=True),
        )

    def get_text(map_column: str, key: str) -> Column:
        return json_text.as_text(F.col(map_column)[key])

    rate_arrays = get_latest_fields(
        filter_valid_messages(validate_events(program_events(spark, data_dir))),
        only=[RATES],
    )
    rates = rate_arrays.select(
        "*", F.posexplode(parse_object_array(F.col("node"))).alias("rate_index", "rate")
    )
    tiers = rates.select(
        "*",
        F.posexplode_outer(parse_object_array(F.col("rate.tiers"))).alias(
            "tier_index", "tier"
        ),
    )
    return tiers.select(
        PROGRAM_ID,
        (F.col("rate_index") + 1).alias("rate_pos"),
        F.zeroifnull(F.col("tier_index") + 1).alias("tier_pos"),
        "message_id",
        get_text("rate", "rate_code").alias("rate_code"),
        get_text("rate", "uom").alias("uom"),
        parse_number(get_text("rate", "amount")).alias("amount"),
        parse_number(get_text("tier", "from_qty"), "decimal(38,4)")
        .try_cast("bigint")
        .alias("from_qty"),
        parse_number(get_text("tier", "discount_pct")).alias("discount_pct"),
    )


def program_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known customer's current programs, with their status and payment terms."""
    programs = get_current_programs(
        program_events(spark, data_dir), ["program_status__c", "payment_terms__c"]
    )
    return join_customer_programs(
        programs, Inputs(spark, data_dir).table("customerinfo")
    )


def program_commitment_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's committed pallet space with actual occupancy."""
    programs = get_current_programs(program_events(spark, data_dir), COMMITMENT_FIELDS)
    return compare_commitment_to_occupancy(
        programs, Inputs(spark, data_dir).table("inventory_consolidated")
    )
