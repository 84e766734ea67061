"""Queries that fit a model and return its results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import change_points, device_profiles
from fleetgauge.models.clusters import cluster_devices
from fleetgauge.models.control_chart import compute_control_chart
from fleetgauge.models.error_risk import predict_next_minute_risk
from fleetgauge.models.forecast import compute_hourly_forecast
from fleetgauge.models.incidents import discover_incidents
from fleetgauge.models.mixture import fit_duration_mixtures
from fleetgauge.operators.codec import decode
from fleetgauge.operators.stored_windows import build_temperature_series
from fleetgauge.operators.trimming import filter_inliers
from fleetgauge.plans.dataset import Dataset

# Default cutoffs between the training and holdout periods.
RISK_TRAINED_UNTIL = datetime(2026, 3, 16, 14, tzinfo=UTC)
FORECAST_ORIGIN = datetime(2026, 3, 13, tzinfo=UTC)


def duration_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each device's history at change points in its hourly median event duration."""
    return change_points.detect_segments(
        change_points.compute_hourly_medians(Dataset(spark, data_dir).readings())
    )


def temperature_control_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed control chart per device to detect gradual overheating that a fixed threshold misses."""
    return compute_control_chart(
        build_temperature_series(Dataset(spark, data_dir).windows())
    )


def temperature_duration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress event duration on temperature for each device."""
    return device_profiles.fit_duration_regressions(
        device_profiles.build_device_profiles(Dataset(spark, data_dir).readings())
    )


def joint_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose combination of temperature and duration is anomalous for their device."""
    return device_profiles.detect_multivariate_anomalies(
        Dataset(spark, data_dir).readings()
    )


def device_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into four clusters by behaviour for peer comparison."""
    return cluster_devices(
        device_profiles.build_device_profiles(Dataset(spark, data_dir).readings())
    )


def duration_mixture_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture per device to find the fast and slow modes that a single mean and standard deviation hide."""
    return fit_duration_mixtures(filter_inliers(Dataset(spark, data_dir).readings()))


def next_minute_error_risk(
    spark: SparkSession, data_dir: str, train_until: datetime = RISK_TRAINED_UNTIL
) -> DataFrame:
    """Predict each device's risk of reporting an error in the next minute, over the holdout period."""
    return predict_next_minute_risk(
        decode(Dataset(spark, data_dir).messages()), train_until
    )


def hourly_temperature_forecast(
    spark: SparkSession, data_dir: str, origin: datetime = FORECAST_ORIGIN
) -> DataFrame:
    """Return a three-day hourly temperature forecast for each device, alongside the actual values."""
    return compute_hourly_forecast(Dataset(spark, data_dir).readings(), origin)


def fleet_incident_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect multi-device incidents (errors, overheating, reporting gaps, clock jumps) and their likely cause."""
    dataset = Dataset(spark, data_dir)
    return discover_incidents(dataset.messages(), dataset.readings())
