"""Queries that maintain and profile the raw archive."""

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import upkeep
from fleetgauge.operators import sketches
from fleetgauge.operators.codec import accepted
from fleetgauge.operators.history import build_hourly_history
from fleetgauge.plans.dataset import RESTART_TIMES, Dataset, ReplayRunner
from fleetgauge.sources.archive import read_archive
from fleetgauge.streaming.landing import start_raw_landing
from fleetgauge.workspace import new_scratch_path

RETENTION_CUTOFF = datetime(2026, 3, 9, tzinfo=UTC)
MAINTENANCE_CUTOFFS = (RETENTION_CUTOFF, datetime(2026, 3, 16, tzinfo=UTC))


def device_history_across_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each device's hourly history from the old minute table, archive and topic, without double counting."""
    dataset = Dataset(spark, data_dir)
    return build_hourly_history(
        dataset.windows(), dataset.readings(), accepted(dataset.messages())
    )


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active devices per hour, per day and overall."""
    return sketches.active_devices(Dataset(spark, data_dir).readings())


def approx_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device-day's distinct reading count and whether it qualifies for the report."""
    return sketches.estimate_threshold_counts(Dataset(spark, data_dir).readings())
