"""Reports based on daily outlier trimming: fleet-wide and rolling p95, device rankings and parameter sweeps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import magnitude_band, or_zero
from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.percentiles import (
    WEIGHT,
    by_measure,
    percentile,
    rank_for_percentiles,
    total,
    value_counts,
)
from fleetgauge.operators.trimming import (
    DEVICE_DAY,
    DURATION,
    select_dated_readings,
    compute_exact_p95,
    is_inlier,
    qualifying_days,
)
from fleetgauge.workspace import materialize, stage


def compute_fleet_p95(inliers: DataFrame) -> DataFrame:
    """Compute the exact 95th percentile of inlier durations per date, across all devices."""
    value_keys = ["date", DURATION]
    device_keys = ["date", "device_id"]
    grouped = inliers.groupingSets(
        [value_keys, device_keys], "date", DURATION, "device_id"
    )
    counts = materialize(grouped.agg(F.count("*").alias(WEIGHT)))
    device_counts = counts.groupBy("date").agg(
        F.count("device_id").alias("num_devices")
    )
    return device_counts.join(
        compute_exact_p95(counts.filter(F.col(DURATION).isNotNull()), ["date"]), "date"
    )


def compute_rolling_p95(inliers: DataFrame, num_days: int = 7) -> DataFrame:
    """Compute the exact 95th percentile of inlier durations over a trailing window for each reported device-day.

    Only the counts per magnitude band are replicated to later days. They identify the band that contains each
    window's percentile, so only that band's values need to be joined and sorted.
    """
    if num_days < 1:
        raise ValueError(f"A rolling span has at least one day, not {num_days}")
    day_offset = F.explode(F.lit(list(range(num_days))))
    band_keys = [*DEVICE_DAY, "band"]
    durations = stage(inliers.select(*DEVICE_DAY, DURATION)).withColumn(
        "band", magnitude_band(DURATION)
    )
    band_counts = value_counts(durations, DEVICE_DAY, "band")

    rolling_window = Window.partitionBy("device_id", "last_day")
    rolling_counts = band_counts.withColumn("shift", day_offset).withColumn(
        "last_day", F.date_add("date", "shift")
    )
    rolling_counts = rolling_counts.withColumns(
        {
            "num_kept": F.sum(WEIGHT).over(rolling_window),
            "shifts": F.collect_set("shift").over(rolling_window),
            "below": or_zero(
                F.sum(WEIGHT).over(
                    rolling_window.orderBy("band").rangeBetween(
                        Window.unboundedPreceding, -1
                    )
                )
            ),
            "up_to": F.sum(WEIGHT).over(rolling_window.orderBy("band")),
        }
    )

    def reaches_p95(cumulative_count: Column) -> Column:
        return 100 * cumulative_count >= 95 * F.col("num_kept")

    p95_bands = rolling_counts.filter(
        F.array_contains("shifts", 0)
        & reaches_p95(F.col("up_to"))
        & ~reaches_p95(F.col("below"))
    )
    p95_bands = p95_bands.select(
        *band_keys,
        WEIGHT,
        "last_day",
        F.size("shifts").alias("num_days"),
        "num_kept",
        "below",
    )
    window_keys = ["device_id", "last_day", "num_days", "num_kept"]
    candidates = join_summaries(durations, materialize(p95_bands), band_keys, WEIGHT)
    counts = value_counts(
        candidates, [*window_keys, "below"], DURATION, durations.count()
    )
    ranked = counts.withColumn(
        "up_to", F.col("below") + F.sum(WEIGHT).over(rolling_window.orderBy(DURATION))
    )
    rolling_p95 = (
        ranked.filter(reaches_p95(F.col("up_to")))
        .groupBy(*window_keys)
        .agg(F.min(DURATION).alias("event_duration_p95"))
    )
    return rolling_p95.withColumnRenamed("last_day", "date")


def rank_slowest_devices(inliers: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` devices with the highest exact p95 duration per date, breaking ties by ascending device ID.

    Spark optimizes the rank filter into a per-task top-k, which avoids sorting all of a date's devices in one task.
    """
    daily_p95 = compute_exact_p95(
        value_counts(
            stage(inliers.select(*DEVICE_DAY, DURATION)), DEVICE_DAY, DURATION
        ),
        DEVICE_DAY,
    )
    slowest_first = Window.partitionBy("date").orderBy(
        F.desc("event_duration_p95"), "device_id"
    )
    ranking = daily_p95.withColumn("place", F.row_number().over(slowest_first)).filter(
        F.col("place") <= top_k
    )
    return ranking.select(
        "date", "place", "device_id", "event_duration_p95", "num_kept"
    )


def sweep_trim_parameters(
    readings: DataFrame,
    thresholds: Sequence[int] = (100, 200, 400),
    sigma_levels: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Compute the daily report's coverage and average p95 for each event count threshold and sigma level.

    All sigma levels are ranked in one pass, as separate weight columns over the same duration counts.
    """
    daily_stats = qualifying_days(readings, *sorted(thresholds))
    counts = materialize(
        join_summaries(
            value_counts(select_dated_readings(readings), DEVICE_DAY, DURATION),
            daily_stats,
            DEVICE_DAY,
        )
    )
    weights = {
        f"kept{sigmas}": F.when(is_inlier(sigmas), F.col(WEIGHT)).otherwise(0)
        for sigmas in sigma_levels
    }
    daily_p95 = rank_for_percentiles(
        counts.withColumns(weights),
        by_measure(DEVICE_DAY, DURATION),
        [95],
        list(weights),
    ).agg(
        *[F.max(name).alias(name) for name in ("proven_events", "num_rows")],
        *[total(name).alias(name) for name in weights],
        *[percentile(DURATION, 95, name).alias(f"{name}_p95") for name in weights],
    )

    def build_metrics(threshold: int, sigmas: int) -> Column:
        qualifies = F.col("proven_events") > threshold
        num_inliers = F.col(f"kept{sigmas}")
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.lit(sigmas).alias("sigmas"),
            F.count_if(qualifies).alias("qualifying_days"),
            F.count_if(qualifies & (num_inliers > 0)).alias("reported_days"),
            or_zero(F.sum(F.when(qualifies, num_inliers))).alias("num_kept"),
            or_zero(F.sum(F.when(qualifies, F.col("num_rows") - num_inliers))).alias(
                "num_trimmed"
            ),
            F.avg(F.when(qualifies, F.col(f"kept{sigmas}_p95"))).alias("avg_p95"),
        )

    metrics = [
        build_metrics(threshold, sigmas)
        for threshold in thresholds
        for sigmas in sigma_levels
    ]
    return daily_p95.agg(F.array(*metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )
