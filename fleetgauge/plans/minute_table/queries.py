"""Queries on the stored minute table."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.minute_table import (
    check_minute_table,
    correct_minutes,
    repair_minutes,
)
from fleetgauge.jobs.topic import run_streams
from fleetgauge.operators import stored_windows
from fleetgauge.operators.windows import with_flat_bounds
from fleetgauge.plans.dataset import RESTART_TIMES, Dataset, ReplayRunner
from fleetgauge.sources.minute_table import minute_table_by_date, read_minute_table
from fleetgauge.streaming.lifecycle import read_committed_watermark
from fleetgauge.workspace import new_scratch_path


def aggregate_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored table's columns, failing if a required column is missing."""
    return check_minute_table(spark, Dataset(spark, data_dir).path("stored_windows"))


def live_minute_table_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the minute table in three streaming runs, recomputing closed windows from the archive before the last."""
    replay = ReplayRunner(spark, data_dir)
    for run_no in replay.deliveries(RESTART_TIMES):
        run_streams(spark, settings := replay.settings())
        if run_no == len(RESTART_TIMES):
            watermark = read_committed_watermark(spark, settings.minute_checkpoint)
            correct_minutes(
                spark, settings.archive, settings.minute_table, until=watermark
            )
    return with_flat_bounds(
        read_minute_table(
            spark, settings.minute_table, also=["origin", "streamed_events"]
        )
    )


def stored_window_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in the stored values, which the schema check does not cover."""
    return stored_windows.audit_windows(Dataset(spark, data_dir).windows())


def stored_window_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a repaired copy of the table with one correctly labelled row per device and minute."""
    output = new_scratch_path(spark, "repaired")
    quarantine_path = new_scratch_path(spark, "unrepairable")
    repair_minutes(
        spark, Dataset(spark, data_dir).path("stored_windows"), output, quarantine_path
    )
    return with_flat_bounds(minute_table_by_date(output).read(spark))


def stored_window_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute windows to hours and days, per device and fleet-wide, without reading the raw events."""
    return stored_windows.roll_up(Dataset(spark, data_dir).windows())


def stored_window_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's per-minute temperature series, filling gaps of up to five minutes."""
    return stored_windows.fill_gaps(
        stored_windows.build_temperature_series(Dataset(spark, data_dir).windows())
    )
