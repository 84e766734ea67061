"""Queries on event durations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from fleetgauge.jobs.daily_report import land_and_report, write_daily_report
from fleetgauge.operators import (
    distributions,
    duration_reports,
    robust_trims,
    sketches,
    trimming,
)
from fleetgauge.plans.dataset import RESTART_TIMES, Dataset, ReplayRunner
from fleetgauge.sources.report_csv import read_report
from fleetgauge.streaming.landing import start_raw_landing
from fleetgauge.streaming.lifecycle import await_streams
from fleetgauge.streaming.report_refresh import report_table, start_report_refresh
from fleetgauge.streaming.running_tables import running_p95_table, start_running_p95
from fleetgauge.workspace import new_scratch_path


def daily_trimmed_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CSV report of each device's daily 95th percentile, excluding outliers and low-volume days."""
    report_path = new_scratch_path(spark, "report")
    write_daily_report(spark, Dataset(spark, data_dir).archive, report_path)
    return read_report(spark, report_path)


def topic_to_p95_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic in a new archive and build the daily CSV report from it in one run."""
    settings = ReplayRunner(spark, data_dir).settings()
    land_and_report(spark, settings)
    return read_report(spark, settings.report)


def incremental_daily_p95(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_TIMES[1]
) -> DataFrame:
    """Build the daily report table over two landing runs, refreshing only the affected device-days after each."""
    replay = ReplayRunner(spark, data_dir)
    report_path = replay.folder("report")
    checkpoint = replay.folder("report_checkpoint")
    for _ in replay.deliveries([stop_at]):
        await_streams(
            [
                start_report_refresh(
                    spark, replay.run(start_raw_landing), report_path, checkpoint
                )
            ]
        )
    return report_table(report_path).read(spark).dropna()


def daily_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the report's underlying statistics for every device-day, including low-volume days."""
    return trimming.compute_daily_stats(Dataset(spark, data_dir).readings())


def trimmed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report's input: readings from qualifying days within three sigmas of the daily mean."""
    return trimming.filter_inliers(Dataset(spark, data_dir).readings())


def daily_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings excluded from the report by outlier trimming, each with its reason."""
    return trimming.find_outliers(Dataset(spark, data_dir).readings())


def fleet_daily_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fleet-wide daily 95th percentile, with outliers trimmed per device."""
    return duration_reports.compute_fleet_p95(trimmed_readings(spark, data_dir))


def rolling_week_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's trimmed 95th percentile over the trailing seven days."""
    return duration_reports.compute_rolling_p95(trimmed_readings(spark, data_dir))


def slowest_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten slowest devices by their trimmed 95th percentile."""
    return duration_reports.rank_slowest_devices(trimmed_readings(spark, data_dir))


def trim_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the event count and sigma thresholds affect the report's coverage and percentile values."""
    return duration_reports.sweep_trim_parameters(Dataset(spark, data_dir).readings())


def robust_daily_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily 95th percentile with trimming that is robust to NaN, extreme outliers and zero variance."""
    return robust_trims.compute_robust_p95(Dataset(spark, data_dir).readings())


def iterated_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily 95th percentile after iterative sigma clipping, so large outliers cannot mask smaller ones."""
    return robust_trims.compute_sigma_clipped_p95(Dataset(spark, data_dir).readings())


def daily_exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact, untrimmed daily percentiles of duration and temperature for every device."""
    return distributions.compute_daily_percentiles(Dataset(spark, data_dir).readings())


def daily_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fleet-wide daily duration histogram with cumulative shares, for a heat map."""
    return distributions.compute_duration_histogram(Dataset(spark, data_dir).readings())


def duration_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in each device's duration distribution."""
    return distributions.compute_daily_drift(Dataset(spark, data_dir).readings())


def running_daily_p95_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming estimate of each device's daily 95th percentile."""
    return (
        running_p95_table(ReplayRunner(spark, data_dir).run(start_running_p95))
        .read(spark)
        .drop("sketch")
    )
