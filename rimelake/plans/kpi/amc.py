"""AMC codes: the cut and adjustment reason codes attributed to the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rimelake.functions.numbers import parse_integer
from rimelake.operators.joins import Lookup

CUT_CODES = "AMC_CUT_CODES"
ADJUSTMENT_CODES = "AMC_ADJUSTMENT_CODES"

# Wildcard values that match any facility or customer, and the settings class that is always excluded.
FACILITY_WILDCARDS = ("-", "%")
CUSTOMER_WILDCARDS = ("-", "----", "/")
EXEMPT_CLASS = 2

_RULE_KEY = ["source_system_code", "reason_code", "rule_facility", "rule_customer"]


def get_amc_rules(settings_df: DataFrame, key_name: str) -> DataFrame:
    """Return the active rules for `key_name`, with wildcards normalized to '-' and per-rule counts in `settings`."""
    active_settings_df = settings_df.filter(
        (F.col("key_nm") == key_name)
        & (F.col("misc1") == "TRUE")
        & (parse_integer(F.col("misc2")) != EXEMPT_CLASS)
    )
    rules_df = active_settings_df.select(
        "source_system_code",
        F.col("value").alias("reason_code"),
        _normalize_wildcard("facility_id", FACILITY_WILDCARDS).alias("rule_facility"),
        _normalize_wildcard("customer_id", CUSTOMER_WILDCARDS).alias("rule_customer"),
    )
    return rules_df.groupBy(*_RULE_KEY).agg(F.count("*").alias("settings"))


def with_weights(
    df: DataFrame, settings_df: DataFrame | None, key_name: str
) -> DataFrame:
    """Explode each row into copies whose `weight` sums to 1 and whose `settings` sums to its matching setting count.

    Each column is null on copies that do not contribute to it, so one scan can compute both a metric and
    its AMC counterpart. If `settings_df` is None, rows are not exploded and only `weight` is added.

    At most four rules can match a row's account and `reason_code`: its facility or the wildcard, combined
    with its customer or the wildcard. Exploding these join keys allows a plain equi-join, whose cost does
    not grow with the number of rules.
    """
    if settings_df is None:
        return df.withColumn("weight", F.lit(1))
    exploded_df = df.withColumn("rule_facility", _explode_with_wildcard("facility_id"))
    exploded_df = exploded_df.withColumn(
        "rule_customer", _explode_with_wildcard("customer_id")
    )
    weight = F.when(
        (F.col("rule_facility") == "-") & (F.col("rule_customer") == "-"), 1
    )
    joined_df = Lookup(get_amc_rules(settings_df, key_name), _RULE_KEY).join_onto(
        exploded_df.withColumn("weight", weight), "left"
    )
    return joined_df.drop("rule_facility", "rule_customer")


def _normalize_wildcard(column: str, wildcards: tuple[str, ...]) -> Column:
    return F.when(F.col(column).isin(*wildcards), "-").otherwise(F.col(column))


def _explode_with_wildcard(column: str) -> Column:
    return F.explode(F.array_distinct(F.array(F.col(column), F.lit("-"))))
