"""Detect escalations: warnings followed shortly by an error from the same device."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.windows import has_valid_event_time
from fleetgauge.schemas import ERROR, POSITION_COLUMNS, WARNING
from fleetgauge.workspace import materialize

ESCALATION_SECONDS = 120


def signals(events: DataFrame) -> DataFrame:
    """Filter decoded events to warnings and errors with a device ID and a valid event time."""
    filtered = events.filter(
        F.col("device_id").isNotNull()
        & has_valid_event_time()
        & F.col("status").isin(WARNING, ERROR)
    )
    return filtered.select("device_id", "event_time", "status", *POSITION_COLUMNS)


def filter_join_candidates(
    stored_signals: DataFrame,
    new_signals: DataFrame,
    within_seconds: int = ESCALATION_SECONDS,
) -> DataFrame:
    """Return the stored signals that may match a new signal from the same device.

    Candidates are errors shortly after a new warning and warnings shortly before a new error.
    """
    time_bucket = F.floor(F.unix_seconds("event_time") / within_seconds)
    is_warning = F.col("status") == WARNING
    join_keys = ["device_id", "slot", "is_warning"]
    candidate_bucket = F.explode(
        F.array(
            time_bucket, F.when(is_warning, time_bucket + 1).otherwise(time_bucket - 1)
        )
    )
    candidate_keys = (
        new_signals.select("device_id", candidate_bucket, ~is_warning)
        .toDF(*join_keys)
        .distinct()
    )
    return (
        stored_signals.withColumns({"slot": time_bucket, "is_warning": is_warning})
        .join(candidate_keys, join_keys, "left_semi")
        .drop(*join_keys[1:])
    )


def escalations(
    warnings: DataFrame, errors: DataFrame, within_seconds: int = ESCALATION_SECONDS
) -> DataFrame:
    """Inner-join each warning to the device's earliest error more than 0 and at most ``within_seconds`` later.

    Time is bucketed by ``within_seconds``. Each bucket collects the distinct error seconds from itself and the next
    bucket (at most ``2 * within_seconds`` values), so each warning joins one row, avoiding a many-to-many join.
    """
    event_second = F.unix_seconds("event_time")
    time_bucket = F.floor(event_second / within_seconds)
    bucketed_warnings = warnings.withColumn("slot", time_bucket)
    bucketed_errors = errors.select(
        "device_id",
        F.explode(F.array(time_bucket, time_bucket - 1)).alias("slot"),
        event_second.alias("error"),
    )
    bucket_summaries = (
        bucketed_errors.unionByName(
            bucketed_warnings.select("device_id", "slot"), allowMissingColumns=True
        )
        .groupBy("device_id", "slot")
        .agg(
            F.collect_set("error").alias("error_seconds"),
            F.count_if(F.col("error").isNull()).alias("num_warnings"),
        )
        .filter((F.size("error_seconds") > 0) & (F.col("num_warnings") > 0))
    )
    matched = join_summaries(
        bucketed_warnings,
        materialize(bucket_summaries),
        ["device_id", "slot"],
        "num_warnings",
        identity=POSITION_COLUMNS,
    )
    next_error = F.array_min(
        F.filter("error_seconds", lambda error_second: error_second > event_second)
    )
    delay = F.col("next_error") - event_second
    return (
        matched.withColumn("next_error", next_error)
        .filter(delay <= within_seconds)
        .select(
            *POSITION_COLUMNS,
            "device_id",
            F.col("event_time").alias("warning_time"),
            F.timestamp_seconds("next_error").alias("error_time"),
            delay.alias("seconds_to_error"),
        )
    )
