"""Run all four core jobs from one settings file."""

import math
import time

from pyspark.sql import SparkSession

from fleetgauge.jobs.daily_report import run_daily_report
from fleetgauge.jobs.minute_table import check_minute_table
from fleetgauge.jobs.topic import create_metrics_observer, start_streams
from fleetgauge.settings import Settings
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, await_streams


def run_all(spark: SparkSession, settings: Settings) -> None:
    """Run raw ingestion and window aggregation, validate the minute table schema, and overwrite the percentile report.

    Validation and reporting run once the streams have caught up or been stopped. With long-running streams, they
    also run after the first micro-batches and then every ``report_interval_seconds``.
    """
    queries, next_report_at = start_streams(spark, settings), (
        math.inf if settings.trigger == AVAILABLE_NOW else 0
    )
    record_metrics = create_metrics_observer(spark, settings, queries)

    def validate_and_report() -> None:
        check_minute_table(spark, settings.minute_table)
        run_daily_report(spark, settings)

    def monitor_progress() -> None:
        nonlocal next_report_at
        record_metrics()
        if time.monotonic() >= next_report_at and all(
            query.lastProgress for query in queries
        ):
            validate_and_report()
            next_report_at = time.monotonic() + settings.report_interval_seconds

    await_streams(queries, monitor_progress)
    validate_and_report()
