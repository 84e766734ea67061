"""Hourly temperature forecasts by closed-form harmonic regression, with a level and a daily cycle per device."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import is_finite
from fleetgauge.functions.times import DAY, HOUR, add_seconds, floor_time, second_of_day
from fleetgauge.workspace import materialize

# Hourly means more than this many degrees from their device's median are treated as sensor faults and clipped.
MAX_SWING = 4.0

# Weight of the fleet-wide prior, in hours of observations, when fitting a device's daily cycle.
_PRIOR_WEIGHT = 1.0

# Number of readings at which an hour gets half the maximum weight.
_HALF_WEIGHT_READINGS = 3

_CROSS_PRODUCT_PAIRS = [
    ("cos", "cos"),
    ("cos", "sin"),
    ("sin", "sin"),
    ("cos", "level"),
    ("sin", "level"),
]


def compute_hourly_forecast(
    readings: DataFrame, origin: datetime, num_hours: int = 72
) -> DataFrame:
    """Return forecast and actual temperatures for ``num_hours`` from ``origin``, for each device with history.

    ``origin`` must fall on a whole hour, and only earlier readings are used for fitting. Each device's daily cycle is
    shrunk toward the fleet's, so a device with a single reading gets the fleet's cycle around its own level.
    """
    if origin.timestamp() % HOUR:
        raise ValueError(f"A forecast starts on a whole hour, not at {origin}")
    valid_readings = readings.dropna(subset=["device_id", "event_time"]).filter(
        is_finite("temperature")
    )
    hourly = valid_readings.groupBy(
        "device_id", floor_time("event_time", HOUR).alias("hour_start")
    )
    hourly = materialize(
        hourly.agg(
            F.avg("temperature").alias("actual"), F.count("*").alias("num_readings")
        )
    )
    before_origin = F.col("hour_start") < F.lit(origin)

    moments = materialize(_compute_weighted_moments(hourly.filter(before_origin)))
    pooled = moments.agg(
        *[
            F.sum(f"{left}_{right}").alias(f"{left}_{right}")
            for left, right in _CROSS_PRODUCT_PAIRS
        ]
    )
    fleet_cos, fleet_sin = pooled.select(*_fit_daily_cycle(0.0, 0.0)).first()
    device_cos, device_sin = _fit_daily_cycle(fleet_cos or 0.0, fleet_sin or 0.0)

    horizon = moments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(num_hours - 1)))
    )
    horizon = horizon.withColumn(
        "hour_start", add_seconds(F.lit(origin), F.col("step") * HOUR)
    )
    forecast = (
        F.col("level")
        + device_cos * (F.cos(_daily_phase()) - F.col("cos"))
        + device_sin * (F.sin(_daily_phase()) - F.col("sin"))
    )
    with_actuals = horizon.join(
        hourly.filter(~before_origin), ["device_id", "hour_start"], "left"
    )
    return with_actuals.select(
        "device_id", "hour_start", "actual", forecast.alias("forecast")
    )


def _daily_phase() -> Column:
    return second_of_day("hour_start") * (math.tau / DAY)


def _compute_weighted_moments(hourly: DataFrame) -> DataFrame:
    """Compute each device's weighted means of level, cosine and sine, and their centred sums of cross products."""
    medians = hourly.groupBy("device_id").agg(
        F.percentile_approx("actual", 0.5).alias("median")
    )
    terms = {
        "level": F.least(
            F.greatest("actual", F.col("median") - MAX_SWING),
            F.col("median") + MAX_SWING,
        ),
        "cos": F.cos(_daily_phase()),
        "sin": F.sin(_daily_phase()),
    }
    weight = F.col("num_readings") / (F.col("num_readings") + _HALF_WEIGHT_READINGS)
    means = {name: F.sum(weight * term) / F.sum(weight) for name, term in terms.items()}
    cross_products = {
        f"{left}_{right}": F.sum(weight * terms[left] * terms[right])
        - F.sum(weight) * means[left] * means[right]
        for left, right in _CROSS_PRODUCT_PAIRS
    }
    by_device = hourly.join(medians, "device_id").groupBy("device_id")
    return by_device.agg(
        *[moment.alias(name) for name, moment in (means | cross_products).items()]
    )


def _fit_daily_cycle(prior_cos: float, prior_sin: float) -> tuple[Column, Column]:
    """Solve the two ridge-regularised normal equations for the cosine and sine coefficients."""
    cos_cos = F.col("cos_cos") + _PRIOR_WEIGHT
    sin_sin = F.col("sin_sin") + _PRIOR_WEIGHT
    cos_sin = F.col("cos_sin")
    cos_level = F.col("cos_level") + _PRIOR_WEIGHT * prior_cos
    sin_level = F.col("sin_level") + _PRIOR_WEIGHT * prior_sin
    determinant = cos_cos * sin_sin - cos_sin * cos_sin
    return (
        (cos_level * sin_sin - sin_level * cos_sin) / determinant,
        (sin_level * cos_cos - cos_level * cos_sin) / determinant,
    )
