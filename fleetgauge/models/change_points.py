"""Change-point detection on each device's hourly median duration, using binary segmentation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import HOUR, floor_time
from fleetgauge.operators.percentiles import (
    by_measure,
    percentile,
    rank_for_percentiles,
    total,
    value_counts,
)
from fleetgauge.operators.trimming import DURATION, select_dated_readings

_SEGMENT_SCHEMA = "device_id string, segment_no int, first_hour bigint, last_hour bigint, num_hours bigint, level double"


def compute_hourly_medians(readings: DataFrame, min_values: int = 10) -> DataFrame:
    """Return the exact median duration of each device-hour with at least ``min_values`` finite durations."""
    keys = ["device_id", "hour"]
    durations = (
        select_dated_readings(readings)
        .filter(is_finite(DURATION))
        .withColumn("hour", floor_time("event_time", HOUR))
    )
    counts = value_counts(durations, keys, DURATION, readings.count())
    hourly_medians = rank_for_percentiles(counts, by_measure(keys, DURATION), [50]).agg(
        total().alias("num_values"),
        percentile(DURATION, 50).cast("double").alias("median"),
    )
    return hourly_medians.filter(F.col("num_values") >= min_values).drop("num_values")


def detect_segments(
    medians: DataFrame, min_hours: int = 3, min_gain: float = 8.0
) -> DataFrame:
    """Split each device's hourly medians into piecewise-constant segments.

    Each group has at most one row per hour, so high-volume devices do not cause skew.
    """

    def segment_device(device_medians: pa.Table) -> pa.Table:
        device_medians = device_medians.sort_by("hour")
        values = device_medians["median"].to_numpy()
        starts = np.array(find_segment_starts(values, min_hours, min_gain))
        sizes = np.diff(starts, append=len(values))
        return pa.table(
            {
                "device_id": device_medians["device_id"].take(starts),
                "segment_no": np.arange(1, len(starts) + 1, dtype=np.int32),
                "first_hour": device_medians["hour"].take(starts),
                "last_hour": device_medians["hour"].take(starts + sizes - 1),
                "num_hours": sizes,
                "level": np.add.reduceat(values, starts) / sizes,
            }
        )

    by_device = medians.withColumn("hour", F.unix_seconds("hour")).groupBy("device_id")
    segments = by_device.applyInArrow(segment_device, _SEGMENT_SCHEMA)
    return segments.withColumns(
        {name: F.timestamp_seconds(name) for name in ("first_hour", "last_hour")}
    )


def find_segment_starts(
    values: np.ndarray, min_size: int, min_gain: float
) -> list[int]:
    """Return the start index of each segment found by binary segmentation.

    Segments are split where the sum of squared deviations falls most, as long as the reduction exceeds ``min_gain``.
    """
    starts, pending = [0], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        size = end - start
        left_sizes = np.arange(min_size, size - min_size + 1)
        if left_sizes.size == 0:
            continue
        prefix_sums = np.cumsum(values[start:end])
        gains = (
            size * prefix_sums[left_sizes - 1] - left_sizes * prefix_sums[-1]
        ) ** 2 / (size * left_sizes * (size - left_sizes))
        best_index = np.argmax(gains)
        if gains[best_index] > min_gain:
            split = start + int(left_sizes[best_index])
            starts.append(split)
            pending += [(start, split), (split, end)]
    return sorted(starts)
