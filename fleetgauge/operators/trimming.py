"""The daily duration report: statistics per device and day, outlier trimming, and percentiles of the inliers.

A device-day *qualifies* if it has more than ``min_events`` distinct rows. A reading of such a day is an *inlier* if
its duration lies strictly within ``sigmas`` sample standard deviations of the day's mean. Rows are deduplicated
only for the threshold check. A day with constant, NaN or infinite durations has no inliers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, sample_stddev
from fleetgauge.functions.times import utc_date
from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.percentiles import (
    by_measure,
    percentile,
    rank_for_percentiles,
    total,
)
from fleetgauge.operators.shares import SHARD, repartition_into_shards
from fleetgauge.schemas import EVENT_COLUMNS
from fleetgauge.workspace import materialize

DEVICE_DAY = ("device_id", "date")
DURATION = "event_duration"

# Report defaults: distinct event count a device-day must exceed, outlier threshold in sigmas, and percentile.
MIN_EVENTS = 200
SIGMAS = 3.0
FRACTION = 0.95

# The rank error of percentile_approx is at most n / accuracy, and zero at typical daily volumes.
PERCENTILE_ACCURACY = 20_000

_MIN_SKETCH_BITS = 4


def with_date(readings: DataFrame) -> DataFrame:
    """Add ``date``, the UTC date of the event."""
    return readings.withColumn("date", utc_date("event_time"))


def select_dated_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null device ID or event time, and add ``date``."""
    return with_date(
        readings.filter(
            F.col("device_id").isNotNull() & F.col("event_time").isNotNull()
        )
    )


def compute_daily_stats(readings: DataFrame, min_events: int = MIN_EVENTS) -> DataFrame:
    """Compute row count, distinct complete row count, and duration mean and standard deviation per device-day.

    Groups with a null device ID or date are included.
    """
    sharded = with_date(
        repartition_into_shards(readings, EVENT_COLUMNS, readings.count())
    )
    stats = sharded.groupBy(*DEVICE_DAY).agg(
        *_duration_stat_aggregates(), _count_distinct_events().alias("num_events")
    )
    return stats.select(
        *DEVICE_DAY,
        "num_rows",
        "num_events",
        "avg_event_duration",
        "stddev_event_duration",
        (F.col("num_events") > min_events).alias("qualifies"),
    )


def qualifying_days(
    readings: DataFrame, min_events: int = MIN_EVENTS, *higher_thresholds: int
) -> DataFrame:
    """Materialize the row count and the duration mean and standard deviation of each qualifying device-day.

    A full distinct count would shuffle the whole archive, but the threshold check needs only a few hundred rows per
    day. Instead, each day uses a theta sketch of 64-bit row hashes, sized to stay in exact mode beyond the largest
    threshold. After a single scan, ``proven_events`` exceeds a given threshold if and only if the true count does.
    """
    size_bits = max(
        max([min_events, *higher_thresholds]).bit_length(), _MIN_SKETCH_BITS
    )
    is_complete = (
        F.col(DURATION).isNotNull()
        & F.col("temperature").isNotNull()
        & F.col("status").isNotNull()
    )
    sketch = F.theta_sketch_agg(
        F.when(is_complete, F.xxhash64(*EVENT_COLUMNS[1:])), size_bits
    )
    daily_stats = (
        select_dated_readings(readings)
        .groupBy(*DEVICE_DAY)
        .agg(
            *_duration_stat_aggregates(),
            F.theta_sketch_estimate(sketch).alias("proven_events"),
        )
    )
    return materialize(daily_stats.filter(F.col("proven_events") > min_events))


def is_inlier(sigmas: float = SIGMAS) -> Column:
    """Check whether a duration is strictly within the sigma bounds. Requires the daily statistics columns."""
    duration = F.col(DURATION)
    low, high = _sigma_bounds(sigmas)
    return is_finite("stddev_event_duration") & (duration > low) & (duration < high)


def filter_inliers(
    readings: DataFrame, min_events: int = MIN_EVENTS, sigmas: float = SIGMAS
) -> DataFrame:
    """Return the inlier readings of qualifying days, with their ``date``."""
    return (
        _with_daily_stats(readings, min_events)
        .filter(is_inlier(sigmas))
        .select(*EVENT_COLUMNS, "date")
    )


def find_outliers(
    readings: DataFrame, min_events: int = MIN_EVENTS, sigmas: float = SIGMAS
) -> DataFrame:
    """Return the readings trimmed from qualifying days, each with the ``reason`` it was excluded."""
    reason = (
        F.when(~is_finite("avg_event_duration"), "non_finite_day")
        .when(F.coalesce("stddev_event_duration", F.lit(0.0)) == 0, "constant_day")
        .when(F.col(DURATION) <= _sigma_bounds(sigmas)[0], "low")
        .otherwise("high")
    )
    outliers = _with_daily_stats(readings, min_events).filter(
        ~is_inlier(sigmas).eqNullSafe(True)
    )
    return outliers.select(*EVENT_COLUMNS, "date", reason.alias("reason"))


def duration_percentile(fraction: float = FRACTION) -> Column:
    """Build a bounded-memory aggregate for an approximate duration percentile, without interpolation."""
    name = f"event_duration_p{fraction * 100:g}".replace(".", "_")
    return F.percentile_approx(DURATION, fraction, PERCENTILE_ACCURACY).alias(name)


def compute_exact_p95(
    counts: DataFrame, keys: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Compute ``num_kept`` and the exact 95th percentile per group from duration value counts.

    The ``carried`` columns are passed through and must be constant within each group.
    """
    return rank_for_percentiles(counts, by_measure(keys, DURATION), [95]).agg(
        *[F.max(name).alias(name) for name in carried],
        total().alias("num_kept"),
        percentile(DURATION, 95).alias("event_duration_p95"),
    )


def compute_trimmed_percentile(
    readings: DataFrame,
    min_events: int = MIN_EVENTS,
    sigmas: float = SIGMAS,
    fraction: float = FRACTION,
) -> DataFrame:
    """Compute the daily report: a percentile of each device-day's inlier durations."""
    return (
        filter_inliers(readings, min_events, sigmas)
        .groupBy(*DEVICE_DAY)
        .agg(duration_percentile(fraction))
    )


def _with_daily_stats(readings: DataFrame, min_events: int) -> DataFrame:
    return join_summaries(
        select_dated_readings(readings),
        qualifying_days(readings, min_events),
        DEVICE_DAY,
    )


def _duration_stat_aggregates() -> list[Column]:
    return [
        F.count("*").alias("num_rows"),
        F.avg(DURATION).alias("avg_event_duration"),
        sample_stddev(DURATION).alias("stddev_event_duration"),
    ]


def _count_distinct_events() -> Column:
    """Count distinct events.

    Duplicates share a shard, so including the shard column preserves the count and lets each task deduplicate locally.
    """
    return F.count_distinct(SHARD, *EVENT_COLUMNS)


def _sigma_bounds(sigmas: float) -> tuple[Column, Column]:
    mean = F.col("avg_event_duration")
    margin = F.col("stddev_event_duration") * sigmas
    return mean - margin, mean + margin
