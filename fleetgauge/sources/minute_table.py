"""The minute table: averages and event counts per device and window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import or_zero
from fleetgauge.functions.times import utc_date
from fleetgauge.schemas import (
    MINUTE_WINDOW_SCHEMA,
    MINUTE_WINDOW_COLUMNS,
    WINDOW_BOUNDS_TYPE,
    WINDOW_MEAN_COLUMNS,
)
from fleetgauge.sources import storage
from fleetgauge.sources.device_folders import (
    ORIGINAL_ID_COLUMN,
    with_path_safe_id,
    with_original_id,
)
from fleetgauge.sources.partitioned_table import PartitionedTable

# Default partitioning of the streamed table. It creates one directory per row, so use DATE_PARTITIONS for large fleets.
MINUTE_PARTITIONS = ("device_id", "window_start")
DATE_PARTITIONS = ("date",)

_STORED_SCHEMA = f"{MINUTE_WINDOW_SCHEMA}, window struct<start: timestamp, end: timestamp>, run_no int, {ORIGINAL_ID_COLUMN} string"


def read_minute_table(
    spark: SparkSession, path: str, also: Sequence[str] = ()
) -> DataFrame:
    """Read a possibly empty minute table with any partitioning. Rebuilt windows override streamed ones.

    ``also`` selects extra columns: run_no, origin ("streamed" or "rebuilt") and streamed_events (the stream's count).
    Files from other writers that store their bounds in Spark's native ``window`` column are also supported.
    """
    bounds = F.coalesce("time_window", F.col("window").cast(WINDOW_BOUNDS_TYPE))
    windows_df = with_original_id(
        spark.read.schema(_STORED_SCHEMA).parquet(path)
    ).withColumns(
        {
            "time_window": bounds,
            "origin": F.lit("streamed"),
            "streamed_events": F.col("num_events"),
        }
    )
    if storage.exists(spark, rebuilt_windows_table(path).path):
        rebuilt_df = (
            rebuilt_windows_table(path)
            .read(spark)
            .withColumn("origin", F.lit("rebuilt"))
        )
        preferred_version = F.min(
            F.struct("origin", *WINDOW_MEAN_COLUMNS, "num_events", "window_start")
        ).alias("preferred")
        stream_aggs = [
            F.max("run_no").alias("run_no"),
            or_zero(F.sum("streamed_events")).alias("streamed_events"),
        ]
        grouped_versions = windows_df.unionByName(
            rebuilt_df, allowMissingColumns=True
        ).groupBy("device_id", "time_window")
        windows_df = grouped_versions.agg(preferred_version, *stream_aggs).select(
            "*", "preferred.*"
        )
    return windows_df.select(*MINUTE_WINDOW_COLUMNS, *also)


def rebuilt_windows_table(path: str) -> PartitionedTable:
    """Return the table of corrections for a streamed minute table, stored in a hidden subdirectory of it."""
    return minute_table_by_date(storage.join_path(path, "_rebuilt/windows"))


def to_minute_layout(windows_df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Prepare streamed windows to be written partitioned by existing columns or by a derived UTC ``date``.

    Partitioning by device shuffles each device into one file per batch. At one row per minute, skew is not a concern.
    """
    if "date" in partition_by:
        windows_df = windows_df.withColumn("date", utc_date("time_window.start_time"))
    return (
        with_path_safe_id(windows_df).repartition("device_id")
        if "device_id" in partition_by
        else windows_df
    )


def minute_table_by_date(path: str) -> PartitionedTable:
    """Return a minute table partitioned by UTC date, the layout used by batch jobs."""
    return PartitionedTable.by_date(
        path, MINUTE_WINDOW_SCHEMA, "time_window.start_time"
    )
