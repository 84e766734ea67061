"""Queries that aggregate events over tumbling, sliding and session windows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.times import MINUTE
from fleetgauge.jobs.minute_table import backfill_minutes
from fleetgauge.operators.codec import accepted
from fleetgauge.operators.windows import aggregate_tumbling_windows, with_flat_bounds
from fleetgauge.plans.dataset import (
    REPLAY_PARTITIONS,
    RESTART_TIMES,
    Dataset,
    ReplayRunner,
)
from fleetgauge.sources.minute_table import minute_table_by_date, read_minute_table
from fleetgauge.streaming import running_tables, windowed
from fleetgauge.workspace import new_scratch_path


def minute_aggregate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the minute table, excluding windows that are still open."""
    output_path = ReplayRunner(spark, data_dir).run(
        windowed.start_minute_aggregates, partition_by=REPLAY_PARTITIONS
    )
    return with_flat_bounds(read_minute_table(spark, output_path))


def minute_aggregate_restart(
    spark: SparkSession, data_dir: str, stop_times: Sequence[datetime] = RESTART_TIMES
) -> DataFrame:
    """Return the minute table after three runs, one per delivery, with the run that wrote each window."""
    runner = ReplayRunner(spark, data_dir)
    for run_no in runner.deliveries(stop_times):
        runner.run(
            windowed.start_minute_aggregates,
            partition_by=REPLAY_PARTITIONS,
            run_no=run_no,
        )
    return with_flat_bounds(read_minute_table(spark, runner.output, also=["run_no"]))


def guarded_minute_stream(
    spark: SparkSession, data_dir: str, stop_times: Sequence[datetime] = RESTART_TIMES
) -> DataFrame:
    """Return the minute table after three deliveries, ignoring event times over a minute ahead of broker time."""
    runner = ReplayRunner(spark, data_dir)
    for _ in runner.deliveries(stop_times):
        runner.run(
            windowed.start_minute_aggregates,
            partition_by=REPLAY_PARTITIONS,
            max_lead_seconds=MINUTE,
        )
    return with_flat_bounds(read_minute_table(spark, runner.output))


def topic_minute_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic's accepted events by minute in batch, equivalent to streaming without a watermark."""
    return with_flat_bounds(
        aggregate_tumbling_windows(accepted(Dataset(spark, data_dir).messages()))
    )


def minute_aggregate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the minute table from the raw archive, including late events."""
    output_path = new_scratch_path(spark, "backfill")
    backfill_minutes(spark, Dataset(spark, data_dir).archive, output_path)
    return with_flat_bounds(minute_table_by_date(output_path).read(spark))


def late_window_upsert_stream(
    spark: SparkSession, data_dir: str, stop_times: Sequence[datetime] = RESTART_TIMES
) -> DataFrame:
    """Return the minute table after three deliveries, upserting windows as late events arrive."""
    runner = ReplayRunner(spark, data_dir)
    for delivery in runner.deliveries(stop_times):
        runner.run(running_tables.start_corrected_minutes, delivery=delivery)
    return with_flat_bounds(
        running_tables.corrected_minutes_table(runner.output).read(spark)
    )


def sliding_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's five-minute moving averages, with a one-minute slide interval."""
    output_path = ReplayRunner(spark, data_dir).run(windowed.start_sliding_means)
    return spark.read.schema(windowed.SLIDING_WINDOW_SCHEMA).parquet(output_path)


def device_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's closed session windows."""
    return spark.read.schema(windowed.SESSION_SCHEMA).parquet(
        ReplayRunner(spark, data_dir).run(windowed.start_sessions)
    )
