"""MAD trimming and sigma clipping for the daily percentile, for days when a spike or NaN breaks the standard trim."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, or_zero
from fleetgauge.operators.joins import MAX_HOT_GROUPS, join_summaries, prefilter_by_keys
from fleetgauge.operators.percentiles import (
    WEIGHT,
    by_measure,
    percentile,
    rank_for_percentiles,
    total,
    value_counts,
)
from fleetgauge.operators.sequences import with_running_sums
from fleetgauge.operators.shares import SHARD
from fleetgauge.operators.trimming import (
    DEVICE_DAY,
    DURATION,
    MIN_EVENTS,
    SIGMAS,
    select_dated_readings,
    compute_exact_p95,
    qualifying_days,
)
from fleetgauge.workspace import materialize, stage

# Number of median absolute deviations (MADs) equivalent to three standard deviations of a normal distribution.
MAD_LIMIT = 4.4478

# Hot key threshold: a device-day with more readings would dominate a shard, so it is spread across all tasks instead.
BUSY_DAY_ROWS = 100_000

_DEVICE_DAY_SHARD_KEY = (*DEVICE_DAY, SHARD)


def compute_robust_p95(
    readings: DataFrame, min_events: int = MIN_EVENTS, mad_limit: float = MAD_LIMIT
) -> DataFrame:
    """Compute the daily p95 of finite durations after trimming outliers by median and MAD.

    A regular device-day is shuffled once, to a task that computes its median, MAD and percentile. A hot device-day is
    ranked in bands, which costs extra shuffles for each statistic but never puts the whole day in one task.
    """

    def compute_trimmed_p95(
        counts_with_mad: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        inliers = counts_with_mad.filter(
            _absolute_deviation() <= F.col("mad") * mad_limit
        )
        return compute_exact_p95(
            inliers, keys, carried=("num_finite", "median_duration", "mad")
        )

    # Count rows for non-qualifying days too, since duplicates of a single reading can make a day hot.
    days = qualifying_days(readings, -1, min_events)
    qualifying = days.filter(F.col("proven_events") > min_events).select(
        *DEVICE_DAY, "num_rows"
    )
    num_rows = days.agg(or_zero(F.sum("num_rows"))).first()[0]
    # Each hot day holds over 1/MAX_HOT_GROUPS of all rows, which bounds the number of hot days.
    is_hot = F.col("num_rows") > max(BUSY_DAY_ROWS, num_rows // MAX_HOT_GROUPS)
    hot_days = F.broadcast(days.filter(is_hot).select(*DEVICE_DAY))

    durations = _select_finite_durations(readings)
    regular_durations = prefilter_by_keys(durations, qualifying, DEVICE_DAY).join(
        hot_days, list(DEVICE_DAY), "left_anti"
    )
    hot_durations = join_summaries(durations, qualifying.filter(is_hot), DEVICE_DAY)
    regular_p95 = compute_trimmed_p95(
        _with_mad_single_shard(regular_durations, num_rows), _DEVICE_DAY_SHARD_KEY
    )
    hot_p95 = compute_trimmed_p95(
        _with_mad_by_bands(hot_durations, num_rows), DEVICE_DAY
    )
    return (
        join_summaries(regular_p95, qualifying, DEVICE_DAY)
        .drop("num_rows")
        .unionByName(hot_p95)
    )


def compute_sigma_clipped_p95(
    readings: DataFrame,
    min_events: int = MIN_EVENTS,
    sigmas: float = SIGMAS,
    max_passes: int = 10,
) -> DataFrame:
    """Compute the daily p95 of finite durations after sigma clipping until convergence or ``max_passes``.

    ``rounds`` counts the passes that removed values. A day whose values are all equal keeps them. Each pass uses
    partial aggregation before its shuffle, so no day is ever held in one task. A day's minimum and maximum show whether
    it has converged, and only unconverged days go on to the next pass.
    """
    if sigmas < 1:
        raise ValueError(
            f"A trim of {sigmas} sigmas could remove all of a day's values"
        )
    mean = F.col("avg_event_duration")
    max_deviation = sigmas * F.col("deviation")

    def is_within_bounds(col_name: str) -> Column:
        return (F.col(col_name) > mean - max_deviation) & (
            F.col(col_name) < mean + max_deviation
        )

    qualifying = qualifying_days(readings, min_events).select(*DEVICE_DAY, "num_rows")
    durations = remaining = stage(
        join_summaries(_select_finite_durations(readings), qualifying, DEVICE_DAY).drop(
            "num_rows"
        )
    )
    pass_stats = []
    for pass_index in range(max_passes + 1):
        daily_stats = remaining.groupBy(*DEVICE_DAY).agg(
            F.count("*").alias("num_rows"),
            F.avg(DURATION).alias("avg_event_duration"),
            F.stddev_samp(DURATION).alias("deviation"),
            F.min(DURATION).alias("least"),
            F.max(DURATION).alias("greatest"),
        )
        has_converged = (F.col("least") == F.col("greatest")) | (
            is_within_bounds("least") & is_within_bounds("greatest")
        )
        daily_stats = materialize(
            daily_stats.withColumn(
                "settled", has_converged | F.lit(pass_index == max_passes)
            )
        )
        pass_stats.append(daily_stats.withColumn("rounds", F.lit(pass_index)))
        if (unconverged := daily_stats.filter(~F.col("settled"))).isEmpty():
            break
        remaining = stage(
            join_summaries(remaining, unconverged, DEVICE_DAY)
            .filter(is_within_bounds(DURATION))
            .select(*durations.columns)
        )

    last_pass = F.max(
        F.struct("rounds", "num_rows", "avg_event_duration", "least", "greatest")
    ).alias("last")
    num_removed = (F.max("num_rows") - F.min("num_rows")).alias("num_removed")
    daily_stats = (
        reduce(DataFrame.union, pass_stats)
        .groupBy(*DEVICE_DAY)
        .agg(last_pass, num_removed)
    )
    daily_stats = materialize(daily_stats.select(*DEVICE_DAY, "num_removed", "last.*"))
    counts_with_bounds = join_summaries(
        value_counts(durations, DEVICE_DAY, DURATION), daily_stats, DEVICE_DAY
    )
    inliers = counts_with_bounds.filter(
        F.col(DURATION).between(F.col("least"), F.col("greatest"))
    )
    return compute_exact_p95(
        inliers, DEVICE_DAY, carried=("rounds", "num_removed", "avg_event_duration")
    ).select(
        *DEVICE_DAY,
        "rounds",
        "num_removed",
        "num_kept",
        "avg_event_duration",
        "event_duration_p95",
    )


def _select_finite_durations(readings: DataFrame) -> DataFrame:
    return (
        select_dated_readings(readings)
        .filter(is_finite(DURATION))
        .select(*DEVICE_DAY, DURATION)
    )


def _absolute_deviation() -> Column:
    return F.abs(F.col(DURATION).cast("double") - F.col("median_duration"))


def _with_mad_single_shard(durations: DataFrame, num_rows: int) -> DataFrame:
    """Return duration counts with daily ``num_finite``, ``median_duration`` and ``mad``, each day in a single shard."""
    # Unlike groupBy, sorting preserves the sign of -0.0. Adding zero normalizes it to 0.0.
    durations = durations.withColumn(DURATION, F.col(DURATION) + F.lit(0).cast("float"))
    counts = value_counts(durations, DEVICE_DAY, DURATION, num_rows, whole_groups=True)
    day_window = Window.partitionBy(*_DEVICE_DAY_SHARD_KEY)

    ranked_durations = with_running_sums(
        counts, by_measure(_DEVICE_DAY_SHARD_KEY, DURATION), WEIGHT
    )
    with_median = ranked_durations.select(
        *counts.columns,
        percentile(DURATION, 50).over(day_window).alias("median_duration"),
    )
    deviations = with_median.withColumn("distance", _absolute_deviation())
    ranked_deviations = with_running_sums(
        deviations, by_measure(_DEVICE_DAY_SHARD_KEY, "distance"), WEIGHT
    )
    return ranked_deviations.select(
        *with_median.columns,
        total().over(day_window).alias("num_finite"),
        percentile("distance", 50).over(day_window).alias("mad"),
    )


def _with_mad_by_bands(durations: DataFrame, num_rows: int) -> DataFrame:
    """Compute the same statistics as ``_with_mad_single_shard``, ranking in bands to support days of any size."""
    counts = materialize(value_counts(durations, DEVICE_DAY, DURATION, num_rows))
    medians = rank_for_percentiles(counts, by_measure(DEVICE_DAY, DURATION), [50]).agg(
        total().alias("num_finite"), percentile(DURATION, 50).alias("median_duration")
    )
    deviations = join_summaries(
        counts, materialize(medians), DEVICE_DAY, "num_finite"
    ).withColumn("distance", _absolute_deviation())
    mad_stats = rank_for_percentiles(
        deviations, by_measure(DEVICE_DAY, "distance"), [50]
    ).agg(
        total().alias("num_finite"),
        F.max("median_duration").alias("median_duration"),
        percentile("distance", 50).alias("mad"),
    )
    return join_summaries(counts, materialize(mad_stats), DEVICE_DAY, "num_finite")
