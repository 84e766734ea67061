"""Operational monitoring queries for the topic and streaming jobs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.topic import run_streams
from fleetgauge.operators import clocks, consumers, topic_health
from fleetgauge.plans.dataset import RESTART_TIMES, Dataset, ReplayRunner
from fleetgauge.streaming.metrics import metrics_table
from fleetgauge.streaming.running_tables import input_rate_table, start_input_rate


def topic_input_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message and byte counts per arrival minute, with the peak second."""
    return (
        input_rate_table(ReplayRunner(spark, data_dir).run(start_input_rate))
        .read(spark)
        .drop("seconds")
    )


def live_stream_metrics(
    spark: SparkSession, data_dir: str, stop_at: datetime = RESTART_TIMES[1]
) -> DataFrame:
    """Run both core streams over two deliveries and return per-batch rates, latency and late-event drops."""
    runner = ReplayRunner(spark, data_dir)
    for _ in runner.deliveries([stop_at]):
        run_streams(spark, runner.settings(metrics=runner.output))
    return metrics_table(runner.output).read(spark)


def batch_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each past batch's input rate, latency and processing rate from the batch log."""
    dataset = Dataset(spark, data_dir)
    return consumers.compute_batch_progress(dataset.batches(), dataset.messages())


def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return consumer lag per job and partition, before and after each completed batch."""
    dataset = Dataset(spark, data_dir)
    return consumers.compute_lag_history(dataset.batches(), dataset.messages())


def landing_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly percentiles of message latency from topic arrival to commit."""
    dataset = Dataset(spark, data_dir)
    return consumers.compute_landing_latency(dataset.batches(), dataset.messages())


def raw_aggregate_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device-minutes where the archive and minute table differ because their jobs read different offsets."""
    dataset = Dataset(spark, data_dir)
    return consumers.reconcile_read_counts(dataset.batches(), dataset.messages())


def misread_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset ranges that a job skipped or read more than once, which need replay or deduplication."""
    dataset = Dataset(spark, data_dir)
    return consumers.find_offset_gaps_and_overlaps(
        dataset.batches(), dataset.messages()
    )


def partition_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's load, hottest key and offset gaps."""
    return topic_health.compute_partition_health(Dataset(spark, data_dir).messages())


def heavy_hitter_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that sent at least 5% of an hour's messages."""
    return topic_health.find_heavy_hitters(Dataset(spark, data_dir).messages())


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's count of duplicate messages caused by retries, and the gap between them."""
    return topic_health.count_duplicate_deliveries(Dataset(spark, data_dir).messages())


def late_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that the minute stream drops as late under its default trigger and watermark delay."""
    return clocks.late_drops(Dataset(spark, data_dir).messages())


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-event drops for each candidate watermark delay."""
    return clocks.sweep_watermark_delays(Dataset(spark, data_dir).messages())


def fast_clock_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return devices whose fast clocks caused on-time events to be dropped as late, with drop counts."""
    return clocks.attribute_drops_to_fast_clocks(Dataset(spark, data_dir).messages())


def device_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with delayed uploads or clock skew relative to the broker."""
    return clocks.compute_clock_skew(Dataset(spark, data_dir).messages())


def epoch_precision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events assigned to the wrong minute or day if epoch seconds are read as 32-bit floats."""
    return clocks.measure_float_epoch_error(Dataset(spark, data_dir).messages())
