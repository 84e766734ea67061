"""Logistic regression on a device's current minute to predict whether it reports an error in the next."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import MINUTE, add_seconds, floor_time
from fleetgauge.schemas import ERROR, WARNING
from fleetgauge.workspace import materialize

# Temperatures outside this range are sensor faults. Minutes with no plausible value are imputed with the typical one.
PLAUSIBLE_TEMPERATURES = (0.0, 60.0)
TYPICAL_TEMPERATURE = 25.0

_REGULARISATION = 0.001


def predict_next_minute_risk(events: DataFrame, train_until: datetime) -> DataFrame:
    """Train on events before ``train_until`` and return ``label`` and ``risk`` for every example from then on.

    An example is a device-minute for which the device also reported in the next minute. The label is whether
    that next minute contains an error. The risk depends only on the example's own minute and the trained model.
    """
    minute_features = materialize(_build_minute_features(events))
    labels = minute_features.select(
        "device_id",
        add_seconds("minute_start", -MINUTE).alias("minute_start"),
        F.col("has_error").alias("label"),
    )
    examples = minute_features.join(labels, ["device_id", "minute_start"])
    # Labels come from the following minute, which must end by the training cutoff to avoid leakage.
    train_examples = examples.filter(
        add_seconds("minute_start", 2 * MINUTE) <= F.lit(train_until)
    )
    test_examples = examples.filter(F.col("minute_start") >= F.lit(train_until))
    return test_examples.select(
        "device_id",
        "minute_start",
        "label",
        _fit_risk(materialize(train_examples)).alias("risk"),
    )


def _build_minute_features(events: DataFrame) -> DataFrame:
    """Build features per device-minute. Rising temperature precedes warnings, and warnings precede errors."""
    event_time = F.col("event_time")
    status = F.col("status")
    is_plausible = F.col("temperature").between(*PLAUSIBLE_TEMPERATURES)
    avg_temperature = F.avg(F.when(is_plausible, F.col("temperature")))
    last_temperature = F.max(F.when(is_plausible, F.struct(event_time, "temperature")))[
        "temperature"
    ]

    def status_rate(name: str) -> Column:
        return F.count_if(status == name) / F.count("*")

    def is_last_status(name: str) -> Column:
        return (
            F.max(F.when(status == name, event_time))
            .eqNullSafe(F.max(event_time))
            .cast("double")
        )

    features = F.array(
        status_rate(ERROR),
        status_rate(WARNING),
        is_last_status(ERROR),
        is_last_status(WARNING),
        F.log(F.count("*")),
        F.coalesce(avg_temperature - TYPICAL_TEMPERATURE, F.lit(0.0)),
        F.coalesce(last_temperature - avg_temperature, F.lit(0.0)),
    )
    valid_events = events.dropna(subset=["device_id", "event_time", "status"])
    by_device_minute = valid_events.groupBy(
        "device_id", floor_time(event_time, MINUTE).alias("minute_start")
    )
    return by_device_minute.agg(
        features.alias("signals"), F.max(status == ERROR).alias("has_error")
    )


def _fit_risk(train_examples: DataFrame) -> Column:
    """Fit the model and return its predicted probability as a column expression.

    Falls back to the current minute's error rate if the training set has fewer than two classes.
    """
    features = F.col("signals")
    if train_examples.select("label").distinct().count() < 2:
        return features[0]
    examples = train_examples.select(
        array_to_vector(features).alias("features"), F.col("label").cast("double")
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-4).fit(examples)
    log_odds = sum(
        (
            features[index] * float(weight)
            for index, weight in enumerate(model.coefficients)
        ),
        model.intercept,
    )
    return 1 / (1 + F.exp(-log_odds))
