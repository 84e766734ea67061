"""Per-device temperature and duration statistics, and the regressions and anomaly detection built on them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite, ratio, sample_stddev
from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.trimming import DURATION, MIN_EVENTS, SIGMAS
from fleetgauge.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from fleetgauge.workspace import materialize

# The 99.9th percentile of a chi-squared variable with two degrees of freedom.
ANOMALY_THRESHOLD = 13.82

# Above this squared correlation, the covariance matrix is too close to singular to invert.
MAX_SQUARED_CORRELATION = 0.999


def build_device_profiles(
    readings: DataFrame, min_readings: int = MIN_EVENTS
) -> DataFrame:
    """Compute means, sample stddevs and correlation for each device with more than ``min_readings`` finite readings."""
    moments = (
        _filter_valid_readings(readings)
        .groupBy("device_id")
        .agg(
            F.count("*").alias("num_readings"),
            F.avg("temperature").alias("avg_temperature"),
            sample_stddev("temperature").alias("stddev_temperature"),
            F.avg(DURATION).alias("avg_event_duration"),
            sample_stddev(DURATION).alias("stddev_event_duration"),
            F.covar_samp("temperature", DURATION).alias("covariance"),
        )
    )
    correlation = ratio(
        F.col("covariance"),
        F.col("stddev_temperature") * F.col("stddev_event_duration"),
    )
    clipped_correlation = F.when(
        F.abs(correlation) > 1, F.signum(correlation)
    ).otherwise(correlation)
    return moments.filter(F.col("num_readings") > min_readings).withColumn(
        "correlation", clipped_correlation
    )


def fit_duration_regressions(device_profiles: DataFrame) -> DataFrame:
    """Regress duration on temperature per device by least squares. The fit is null if temperature is constant."""
    correlation = F.coalesce("correlation", F.lit(0.0))
    num_readings = F.col("num_readings")
    duration_stddev = F.col("stddev_event_duration")
    slope = ratio(correlation * duration_stddev, F.col("stddev_temperature"))
    rmse = duration_stddev * F.sqrt(
        (1 - correlation * correlation) * (num_readings - 1) / num_readings
    )
    return device_profiles.select(
        "device_id",
        "num_readings",
        slope.alias("slope"),
        (F.col("avg_event_duration") - slope * F.col("avg_temperature")).alias(
            "intercept"
        ),
        F.when(slope.isNotNull(), rmse).alias("rmse"),
        "correlation",
    )


def detect_multivariate_anomalies(
    readings: DataFrame,
    min_readings: int = MIN_EVENTS,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return readings whose squared Mahalanobis distance from their device's profile exceeds ``threshold``."""
    correlation = F.col("correlation")
    profiles = materialize(
        build_device_profiles(readings, min_readings).filter(
            correlation * correlation < MAX_SQUARED_CORRELATION
        )
    )
    z_temp = _z_score("temperature")
    z_duration = _z_score(DURATION)
    score = (
        z_temp * z_temp
        - 2 * correlation * z_temp * z_duration
        + z_duration * z_duration
    ) / (1 - correlation * correlation)
    with_profiles = join_summaries(
        _filter_valid_readings(readings), profiles, ["device_id"], "num_readings"
    )
    return with_profiles.select(*EVENT_COLUMNS, score.alias("score")).filter(
        F.col("score") > threshold
    )


def compute_duration_baselines(
    readings: DataFrame, min_readings: int = MIN_EVENTS
) -> DataFrame:
    """Compute the mean and sample stddev of all finite durations per device.

    Only devices with more than ``min_readings`` finite durations and non-zero variance are returned.
    """
    by_device = readings.filter(
        F.col("device_id").isNotNull() & is_finite(DURATION)
    ).groupBy("device_id")
    baselines = by_device.agg(
        F.count("*").alias("num_readings"),
        F.avg(DURATION).alias("avg_event_duration"),
        sample_stddev(DURATION).alias("stddev_event_duration"),
    )
    return baselines.filter(
        (F.col("num_readings") > min_readings) & (F.col("stddev_event_duration") > 0)
    )


def detect_baseline_outliers(
    events: DataFrame, baselines: DataFrame, sigmas: float = SIGMAS
) -> DataFrame:
    """Return decoded messages whose duration is at least ``sigmas`` stddevs from their device's baseline.

    ``events`` may be a batch or streaming DataFrame.
    """
    valid_events = events.filter(is_finite(DURATION))
    with_baselines = join_summaries(
        valid_events,
        baselines,
        ["device_id"],
        "num_readings",
        identity=POSITION_COLUMNS,
    )
    return with_baselines.withColumn("z_score", _z_score(DURATION)).filter(
        F.abs("z_score") >= sigmas
    )


def _filter_valid_readings(readings: DataFrame) -> DataFrame:
    return readings.filter(
        F.col("device_id").isNotNull() & is_finite("temperature") & is_finite(DURATION)
    )


def _z_score(measure: str) -> Column:
    return (F.col(measure) - F.col(f"avg_{measure}")) / F.col(f"stddev_{measure}")
