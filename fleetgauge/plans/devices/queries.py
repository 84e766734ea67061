"""Queries on the health of individual devices."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import timelines, topic_health
from fleetgauge.operators.codec import decode
from fleetgauge.plans.dataset import Dataset, ReplayRunner
from fleetgauge.schemas import POSITION_COLUMNS
from fleetgauge.streaming import alerts, running_tables, windowed


def error_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each device's failures and time to recovery, using the error events that landing drops."""
    return timelines.find_error_episodes(decode(Dataset(spark, data_dir).messages()))


def device_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's failure frequency and recovery time, to prioritize servicing."""
    return timelines.compute_reliability(error_episodes(spark, data_dir))


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize device transitions between ok, warning and error, with the time spent in each status."""
    return timelines.compute_status_transitions(
        decode(Dataset(spark, data_dir).messages())
    )


def hourly_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly status counts and error rates per device, which the filtered tables cannot provide."""
    return topic_health.count_events_by_status(Dataset(spark, data_dir).messages())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over ten minutes in each device's archived readings."""
    return timelines.reporting_gaps(Dataset(spark, data_dir).readings())


def temperature_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a device's temperature exceeded its expected range."""
    return timelines.find_temperature_excursions(Dataset(spark, data_dir).readings())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical temperature readings from a sensor."""
    return timelines.find_stuck_runs(Dataset(spark, data_dir).readings())


def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted mean temperatures and time coverage, avoiding bias from irregular sampling."""
    return timelines.compute_time_weighted_temperature(
        Dataset(spark, data_dir).readings()
    )


def device_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's latest reading and status, including errors."""
    output = ReplayRunner(spark, data_dir).run(running_tables.start_latest_state)
    return running_tables.latest_state_table(output).read(spark).drop(*POSITION_COLUMNS)


def baseline_outlier_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for streamed events with a duration outside their device's historical three-sigma bounds."""
    replay = ReplayRunner(spark, data_dir)
    output = replay.run(alerts.start_baseline_alerts, archive=replay.data.archive)
    return spark.read.schema(alerts.BASELINE_ALERT_SCHEMA).parquet(output)


def error_rate_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for five-minute windows in which at least half of a device's events were errors."""
    output = ReplayRunner(spark, data_dir).run(windowed.start_error_rate_alerts)
    return spark.read.schema(windowed.ERROR_RATE_ALERT_SCHEMA).parquet(output)


def warning_escalation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warnings followed by an error from the same device within two minutes."""
    return alerts.escalation_table(
        ReplayRunner(spark, data_dir).run(alerts.start_escalations)
    ).read(spark)


def silent_device_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when devices stopped sending for over ten minutes, and when they resumed."""
    return alerts.read_silences(
        spark, ReplayRunner(spark, data_dir).run(alerts.start_silence_alerts)
    )
