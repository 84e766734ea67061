"""Untrimmed distributions of the archived measures: percentiles, histograms and day-over-day drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.operators.percentiles import (
    by_measure,
    percentile,
    rank_for_percentiles,
    total,
    value_counts,
)
from fleetgauge.operators.sequences import with_running_sums
from fleetgauge.operators.trimming import (
    DEVICE_DAY,
    DURATION,
    MIN_EVENTS,
    select_dated_readings,
    with_date,
)
from fleetgauge.schemas import WARNING


def compute_daily_percentiles(
    readings: DataFrame, percentiles: tuple[int, ...] = (50, 90, 95, 99)
) -> DataFrame:
    """Compute exact percentiles, minimum and maximum of finite durations and temperatures per device-day."""
    keys = [*DEVICE_DAY, "measure"]
    measure_structs = [
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"))
        for name in (DURATION, "temperature")
    ]
    unpivoted = select_dated_readings(readings).select(
        *DEVICE_DAY, F.inline(F.array(*measure_structs))
    )
    counts = value_counts(
        unpivoted.filter(is_finite("value")),
        keys,
        "value",
        len(measure_structs) * readings.count(),
    )
    output_percentiles = {
        "min_value": 0,
        **{f"p{percent}": percent for percent in percentiles},
        "max_value": 100,
    }
    return rank_for_percentiles(
        counts, by_measure(keys, "value"), output_percentiles.values()
    ).agg(
        total().alias("num_values"),
        *[
            percentile("value", percent).alias(name)
            for name, percent in output_percentiles.items()
        ],
    )


def compute_duration_histogram(readings: DataFrame, max_bucket: int = 60) -> DataFrame:
    """Compute a daily fleet-wide histogram of finite durations, with unit-width, underflow and overflow buckets."""
    valid_readings = with_date(readings).filter(
        F.col("event_time").isNotNull() & is_finite(DURATION)
    )
    bucket = F.floor(
        F.least(F.greatest(DURATION, F.lit(-1.0)), F.lit(float(max_bucket)))
    ).cast("int")
    bucket_counts = valid_readings.groupBy("date", bucket.alias("bucket")).agg(
        F.count("*").alias("num_events"),
        F.count_if(F.col("status") == WARNING).alias("num_warnings"),
    )
    date_window = Window.partitionBy("date")
    cumulative_share = F.sum("num_events").over(date_window.orderBy("bucket")) / F.sum(
        "num_events"
    ).over(date_window)
    return bucket_counts.withColumn("cumulative_share", cumulative_share)


def compute_daily_drift(readings: DataFrame, min_values: int = MIN_EVENTS) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each device-day's finite durations and the previous day's.

    Each value counts toward its own day's current sample and the next day's previous sample, so a single
    ranking of the merged values yields both cumulative distributions.
    """
    exploded = (
        select_dated_readings(readings)
        .filter(is_finite(DURATION))
        .withColumn("days_ahead", F.explode(F.lit([0, 1])))
    )
    counts = exploded.groupBy(
        "device_id", F.date_add("date", "days_ahead").alias("date"), DURATION
    ).agg(
        F.count_if(F.col("days_ahead") == 0).alias("current"),
        F.count_if(F.col("days_ahead") == 1).alias("previous"),
    )
    cumulative_counts = with_running_sums(
        counts, by_measure(DEVICE_DAY, DURATION), "current", "previous"
    )
    current_cdf, previous_cdf = [
        (F.col(f"{sample}_before") + F.col(sample)) / F.col(f"{sample}_total")
        for sample in ("current", "previous")
    ]
    return (
        cumulative_counts.filter(
            F.least("current_total", "previous_total") > min_values
        )
        .groupBy(*DEVICE_DAY)
        .agg(
            F.sum("current").alias("num_values"),
            F.sum("previous").alias("num_previous"),
            F.max(F.abs(current_cdf - previous_cdf)).alias("distance"),
        )
    )
