"""Jobs that validate, backfill and repair the stored minute table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators import stored_windows
from fleetgauge.operators.windows import WINDOW_LENGTH, aggregate_tumbling_windows
from fleetgauge.schemas import MINUTE_WINDOW_SCHEMA
from fleetgauge.sources.archive import Manifest, read_archive
from fleetgauge.sources.minute_table import (
    minute_table_by_date,
    read_minute_table,
    rebuilt_windows_table,
)
from fleetgauge.sources.storage import (
    is_streaming_output,
    require_empty,
    require_disjoint_paths,
)

PREVIEW_ROWS = 10

# Lower bound on the start time of any streamed window.
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def check_minute_table(spark: SparkSession, minute_table: str) -> DataFrame:
    """Print the stored schema, fail if a required column is missing, and otherwise preview the table.

    The schema is inferred from the data files and partition directories. If a stream has not emitted any windows
    yet, its declared schema is validated instead. Returns one row per column.
    """
    declared_df = spark.read.schema(MINUTE_WINDOW_SCHEMA).parquet(minute_table)
    df = (
        declared_df
        if is_streaming_output(spark, minute_table) and declared_df.isEmpty()
        else spark.read.parquet(minute_table)
    )
    df.printSchema()
    stored_windows.require_columns(df)
    df.show(PREVIEW_ROWS, truncate=False)
    return stored_windows.describe_columns(df)


def backfill_minutes(spark: SparkSession, archive: str, output: str) -> None:
    """Recompute minute windows from the archive, including late events, and upsert them into the output table.

    The output must be a separate table. Streaming sink directories are rejected; use correct-minutes for those.
    """
    require_disjoint_paths(spark, archive, output)
    minute_table_by_date(output).upsert(
        aggregate_tumbling_windows(read_archive(spark, archive)),
        ["device_id", "window_start"],
    )


def correct_minutes(
    spark: SparkSession,
    archive: str,
    minute_table: str,
    until: datetime,
    since: datetime = _EPOCH,
    window_length: str = WINDOW_LENGTH,
) -> None:
    """Recompute a streamed table's windows between ``since`` and ``until`` from the archive, including late events.

    The stream can keep running: recomputed windows are stored alongside its files, and ``read_minute_table`` gives them
    precedence over streamed ones. Windows before the archive's retention cutoff are skipped because their readings
    have expired. This job is idempotent.
    """
    require_disjoint_paths(spark, archive, minute_table)
    range_start = F.greatest(
        F.lit(since),
        F.timestamp_seconds(F.lit(Manifest.of(spark, archive).expired_before)),
    )
    readings_df = read_archive(spark, archive).filter(
        F.col("event_time").between(range_start, F.lit(until))
    )
    is_in_range = (F.col("time_window.start_time") >= range_start) & (
        F.col("time_window.end_time") <= F.lit(until)
    )
    windows_df = aggregate_tumbling_windows(readings_df, window_length).filter(
        is_in_range
    )
    rebuilt_windows_table(minute_table).upsert(windows_df, ["device_id", "time_window"])


def repair_minutes(
    spark: SparkSession, minute_table: str, output: str, quarantine: str
) -> None:
    """Write one valid row per device and minute to a new directory, and quarantine rows that cannot be repaired."""
    require_disjoint_paths(spark, minute_table, output, quarantine)
    require_empty(spark, output, quarantine)
    windows_df = read_minute_table(spark, minute_table)
    stored_windows.find_invalid_windows(windows_df).write.mode("append").parquet(
        quarantine
    )
    minute_table_by_date(output).append(stored_windows.repair_windows(windows_df))
