"""Build a unified hourly history per device from the legacy minute table, the raw archive and the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite, is_finite, or_zero, ratio
from fleetgauge.functions.times import HOUR, MINUTE, floor_time
from fleetgauge.operators.stored_windows import repair_windows
from fleetgauge.schemas import EVENT_COLUMNS

_MEASURES = ("temperature", "event_duration")


def build_hourly_history(
    windows: DataFrame, readings: DataFrame, events: DataFrame
) -> DataFrame:
    """Compute event counts by source, mean temperature and mean duration per device and hour.

    Events are deduplicated, with the archive taking precedence. A stored window is used only if the device has no
    events in that minute, and is weighted by its event count. Every step uses partial aggregation before its
    shuffle, so hot devices and retry storms do not overload a single task.
    """
    archived = readings.select(*EVENT_COLUMNS, F.lit(True).alias("archived"))
    all_events = archived.union(events.select(*EVENT_COLUMNS, F.lit(False))).filter(
        F.col("event_time").isNotNull()
    )
    deduplicated = all_events.groupBy(*EVENT_COLUMNS).agg(
        F.when(F.max("archived"), "archive").otherwise("topic").alias("store")
    )
    event_rows = deduplicated.select(
        "device_id", floor_time("event_time", MINUTE), "store", F.lit(1), *_MEASURES
    )
    avg_columns = [f"avg_{name}" for name in _MEASURES]
    window_rows = repair_windows(windows).select(
        "device_id",
        "time_window.start_time",
        F.lit("window"),
        "num_events",
        *avg_columns,
    )
    combined = event_rows.union(window_rows).toDF(
        "device_id", "minute", "store", "weight", *_MEASURES
    )

    weight = F.col("weight")
    is_window = F.col("store") == "window"
    metrics = {
        f"{source}_events": F.when(F.col("store") == source, weight)
        for source in ("window", "archive", "topic")
    }
    count_aggs = [or_zero(F.sum(name)).alias(name) for name in metrics]
    for name in _MEASURES:
        metrics |= {
            f"{name}_sum": finite(name) * weight,
            f"{name}_weight": F.when(is_finite(name), weight),
        }

    def sum_with_window_fallback(metric: Column) -> Column:
        return F.when(F.bool_and(is_window), F.sum(metric)).otherwise(
            F.sum(F.when(~is_window, metric))
        )

    minute_aggs = [
        sum_with_window_fallback(metric).alias(name) for name, metric in metrics.items()
    ]
    minute_totals = combined.groupBy("device_id", "minute").agg(*minute_aggs)
    return minute_totals.groupBy(
        "device_id", floor_time("minute", HOUR).alias("hour_start")
    ).agg(
        *count_aggs,
        *[
            ratio(F.sum(f"{name}_sum"), F.sum(f"{name}_weight")).alias(f"avg_{name}")
            for name in _MEASURES
        ],
    )
