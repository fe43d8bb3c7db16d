"""Long-range KPI estimates: approximate distinct counts, lead time quantiles and occupancy trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rimelake.functions.numbers import total
from rimelake.plans.kpi.measures import DISTINCT_COUNT_MEASURES, counted_id
from rimelake.plans.kpi.movements import (
    ORDER,
    STORAGE,
    filter_kpi_movements,
    customer_id_or_default,
    select_dated_movements,
)
from rimelake.plans.kpi.orders import DISPATCHED, lead_time_hours
from rimelake.sources.schemas import ACCOUNT_KEY, SITE_KEY
from rimelake.sources.tables import Inputs

# A sketch with 2^14 entries is exact up to that many distinct IDs; above that, its standard error is 0.8%.
SKETCH_SIZE_LOG2 = 14

QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
QUANTILE_ACCURACY = 10_000

MIN_TRAINING_DAYS = 3
EPSILON = 1e-9


def approx_distinct_counts(
    movements: DataFrame, size_log2: int = SKETCH_SIZE_LOG2
) -> DataFrame:
    """Estimate distinct items, lots, orders and receipts per site, by month and overall (period 'all').

    A single scan builds monthly theta sketches, which are unioned for the overall estimate. Theta
    sketches retain the smallest hashes, so row order and duplicates do not affect the result.
    """
    month = F.substring(F.col("report_date").cast("string"), 1, 7).alias("month")
    # Sketches ignore empty strings, which are valid IDs here. Add a prefix so they are counted.
    sketches = [
        F.theta_sketch_agg(F.concat(F.lit("#"), counted_id(name)), size_log2).alias(
            name
        )
        for name in DISTINCT_COUNT_MEASURES
    ]
    monthly = (
        filter_kpi_movements(movements)
        .groupBy(*SITE_KEY, month)
        .agg(F.count("*").alias("rows"), *sketches)
    )
    periods = monthly.withColumn("period", F.explode(F.array("month", F.lit("all"))))
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(name, size_log2)).alias(name)
        for name in DISTINCT_COUNT_MEASURES
    ]
    return periods.groupBy(*SITE_KEY, "period").agg(
        F.sum("rows").alias("movements"), *estimates
    )


def kpi_approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and overall distinct counts per site, since daily distinct counts are not additive."""
    return approx_distinct_counts(
        Inputs(spark, data_dir).table("inventory_consolidated")
    )


def lead_time_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's p50, p90 and p99 lead time in hours using mergeable quantile summaries."""
    headers = Inputs(spark, data_dir).table("document_hdr")
    dispatched = headers.filter(
        (F.col("document_type") == ORDER) & (F.col("status") == DISPATCHED)
    )
    lead_times = dispatched.select(*SITE_KEY, lead_time_hours().alias("hours")).filter(
        F.col("hours").isNotNull()
    )
    quantiles = F.percentile_approx(
        "hours", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return lead_times.groupBy(*SITE_KEY).agg(
        F.count("*").alias("header_rows"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def occupancy_trend_forecast(
    spark: SparkSession, data_dir: str, first_test_day: date = date(2023, 11, 13)
) -> DataFrame:
    """Fit a least-squares linear trend to each customer's daily billed occupancy before `first_test_day`.

    `level` is the prediction for `first_test_day` and `forecast_day_7` is the prediction six days later.
    Days from `first_test_day` onward form the test set, and `test_mae` is the mean absolute error on it.
    """
    stock = select_dated_movements(
        Inputs(spark, data_dir).table("inventory_consolidated"), STORAGE
    )
    day_offset = (
        F.datediff("report_date", F.lit(first_test_day)).cast("decimal(7,0)").alias("x")
    )
    points = stock.groupBy(*SITE_KEY, customer_id_or_default(), day_offset).agg(
        total("billing_occupancy_count_calc").alias("y")
    )

    # Each account has one row per day, so window partitions are small. Decimal sums avoid floating-point error.
    x = F.col("x")
    y = F.col("y")
    is_train = F.col("x") < 0
    terms = {"n": F.lit(1), "sx": x, "sy": y, "sxx": x * x, "sxy": x * y}
    account_window = Window.partitionBy(*ACCOUNT_KEY)
    with_sums = points.withColumns(
        {
            name: F.sum(F.when(is_train, term)).over(account_window)
            for name, term in terms.items()
        }
    )
    n, sx, sy, sxx, sxy = map(F.col, terms)
    denominator = (n * sxx - sx * sx).cast("double")
    coefficients = {
        "slope": (n * sxy - sx * sy).cast("double") / denominator,
        "level": (sy * sxx - sx * sxy).cast("double") / denominator,
    }
    fitted = with_sums.filter(n >= MIN_TRAINING_DAYS).withColumns(coefficients)

    slope, intercept = F.col("slope"), F.col("level")
    abs_error = F.abs(intercept + slope * x - y)
    return fitted.groupBy(*ACCOUNT_KEY).agg(
        F.count_if(is_train).alias("train_days"),
        F.count_if(~is_train).alias("test_days"),
        _zero_if_negligible(F.max(slope)).alias("slope"),
        _zero_if_negligible(F.max(intercept)).alias("level"),
        _zero_if_negligible(F.max(intercept + slope * 6)).alias("forecast_day_7"),
        _zero_if_negligible(F.avg(F.when(~is_train, abs_error))).alias("test_mae"),
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < EPSILON, 0.0).otherwise(value)
