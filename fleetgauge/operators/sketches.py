"""Approximate aggregates using mergeable sketches: HyperLogLog for distinct counts and KLL for percentiles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import DAY, HOUR, floor_time
from fleetgauge.operators.trimming import (
    DEVICE_DAY,
    DURATION,
    MIN_EVENTS,
    select_dated_readings,
)
from fleetgauge.schemas import EVENT_COLUMNS

# 2^14 registers give a standard error of 0.8% in at most 8 KB. Both are much lower at small cardinalities.
HLL_BITS = 14

# A rank error of about 0.7% at 99% confidence in at most 6 KB; exact up to 400 values.
KLL_SIZE = 400


def active_devices(readings: DataFrame) -> DataFrame:
    """Count readings and estimate distinct devices per hour, per day and overall, in a single pass."""
    hourly = (
        select_dated_readings(readings)
        .groupBy(floor_time("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("num_readings"),
            _distinct_sketch("device_id").alias("devices"),
        )
    )
    periods = (
        hourly.withColumn("day", floor_time("hour", DAY))
        .rollup("day", "hour")
        .agg(
            F.sum("num_readings").alias("num_readings"),
            F.hll_sketch_estimate(F.hll_union_agg("devices")).alias("active_devices"),
        )
    )
    grain = (
        F.when(F.col("hour").isNotNull(), "hour")
        .when(F.col("day").isNotNull(), "day")
        .otherwise("all")
    )
    return periods.select(
        grain.alias("grain"),
        F.coalesce("hour", "day").alias("period_start"),
        "num_readings",
        "active_devices",
    )


def estimate_threshold_counts(
    readings: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Estimate the distinct row count per device-day and flag whether it exceeds the report's threshold."""
    estimate = F.least(
        F.hll_sketch_estimate(_distinct_sketch(*EVENT_COLUMNS[1:])), F.count("*")
    )
    daily_counts = (
        select_dated_readings(readings)
        .groupBy(*DEVICE_DAY)
        .agg(F.count("*").alias("num_rows"), estimate.alias("approx_events"))
    )
    return daily_counts.withColumn(
        "likely_qualifies", F.col("approx_events") > min_events
    )


def build_daily_sketches(readings: DataFrame) -> DataFrame:
    """Build a KLL ``sketch`` of finite durations per device-day, with their exact count as ``num_events``."""
    daily_groups = (
        select_dated_readings(readings).filter(is_finite(DURATION)).groupBy(*DEVICE_DAY)
    )
    return daily_groups.agg(
        F.count("*").alias("num_events"),
        F.kll_sketch_agg_float(DURATION, KLL_SIZE).alias("sketch"),
    )


def sketch_merge_aggregates() -> list[Column]:
    """Return the aggregates that merge rows from ``build_daily_sketches`` into one count and sketch."""
    return [
        F.sum("num_events").alias("num_events"),
        F.kll_merge_agg_float("sketch", KLL_SIZE).alias("sketch"),
    ]


def sketch_percentile(percent: int) -> Column:
    """Estimate a duration percentile from the ``sketch`` column."""
    return F.kll_sketch_get_quantile_float("sketch", F.lit(percent / 100))


def compute_weekly_percentiles(
    daily_sketches: DataFrame, percents: tuple[int, ...] = (50, 95, 99)
) -> DataFrame:
    """Estimate weekly percentiles per device and for the fleet (null ``device_id``). Weeks start on Monday."""
    with_week = daily_sketches.withColumn(
        "week_start", F.date_sub("date", F.weekday("date"))
    )
    weekly_groups = with_week.groupingSets(
        [["device_id", "week_start"], ["week_start"]], "device_id", "week_start"
    )
    return weekly_groups.agg(
        F.size(F.collect_set("date")).alias("num_days"), *sketch_merge_aggregates()
    ).select(
        "device_id",
        "week_start",
        "num_days",
        F.col("num_events").alias("num_values"),
        *[sketch_percentile(percent).alias(f"p{percent}") for percent in percents],
    )


def _distinct_sketch(*columns: str) -> Column:
    # Hashing first also ensures empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_BITS)
