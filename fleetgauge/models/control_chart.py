"""Per-device control charts: EWMA-smoothed temperature and a one-sided CUSUM to detect gradual overheating."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_POINT_SCHEMA = "device_id string, start_time timestamp, avg_temperature double, smoothed double, excess double"


def compute_control_chart(
    series: DataFrame,
    smoothing: float = 0.1,
    slack: float = 0.5,
    threshold: float = 5.0,
) -> DataFrame:
    """Add ``smoothed``, ``excess`` and ``alarm`` to a series with one ``avg_temperature`` per device and minute.

    ``excess`` is the upper CUSUM, floored at 0. Each increment is the temperature minus the previous smoothed value
    minus ``slack``, and the floor is applied by subtracting the running minimum from the running sum. Both statistics
    are vectorised over each sorted Arrow batch. Only the last row's state carries over, so no history is held in
    memory. With one row per minute, high-volume devices do not cause skew.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_device = None
        last_smoothed = 0.0
        last_excess = 0.0
        for batch in batches:
            # Prepend the previous batch's state as an extra row. It joins group 0 if the same device continues.
            device_codes = batch["device_id"].dictionary_encode().indices.to_numpy()
            group_ids = np.append(
                0 if batch["device_id"][0].as_py() == last_device else -1, device_codes
            )
            temperatures = pd.Series(np.append(last_smoothed, batch["avg_temperature"]))
            smoothed = (
                temperatures.groupby(group_ids)
                .ewm(alpha=smoothing, adjust=False)
                .mean()
                .droplevel(0)
            )
            increments = (
                temperatures - smoothed.groupby(group_ids).shift() - slack
            ).fillna(0.0)
            increments[0] = last_excess
            running_sums = increments.groupby(group_ids).cumsum()
            excess = running_sums - running_sums.groupby(group_ids).cummin().clip(
                upper=0.0
            )
            last_device = batch["device_id"][-1].as_py()
            last_smoothed = smoothed.iloc[-1]
            last_excess = excess.iloc[-1]
            yield batch.append_column("smoothed", smoothed.values[1:]).append_column(
                "excess", excess.values[1:]
            )

    points = series.select("device_id", "start_time", "avg_temperature")
    sorted_points = points.repartition("device_id").sortWithinPartitions(
        "device_id", "start_time"
    )
    return sorted_points.mapInArrow(process_partition, _POINT_SCHEMA).withColumn(
        "alarm", F.col("excess") > threshold
    )
