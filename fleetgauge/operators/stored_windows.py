"""Validate, repair and reuse a stored table of one-minute windows whose raw events may no longer be available."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite, is_finite
from fleetgauge.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_seconds,
    floor_time,
    minute_label,
    seconds_between,
)
from fleetgauge.operators.sequences import device_time_ordering, with_next_value
from fleetgauge.operators.windows import to_minute_rows
from fleetgauge.schemas import WINDOW_MEAN_COLUMNS

# Columns that downstream consumers of the minute table depend on.
REQUIRED_COLUMNS = (
    "avg_temperature",
    "avg_event_duration",
    "num_events",
    "device_id",
    "window_start",
)

_WINDOW_START_FIELD = "time_window.start_time"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, missing: Sequence[str]):
        super().__init__(f"Required columns are missing: {', '.join(missing)}")
        self.missing = tuple(missing)


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> None:
    """Raise if a required column is missing. Names must match exactly; extra columns are allowed."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def describe_columns(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per top-level column, with whether it is required and its base type name."""
    columns = F.lit([list(name_and_type) for name_and_type in df.dtypes])
    name = F.col("column")[0]
    full_type = F.col("column")[1]
    return (
        df.sparkSession.tvf.explode(columns)
        .toDF("column")
        .select(
            name.alias("column_name"),
            name.isin(*required).alias("required"),
            F.regexp_extract(full_type, r"^\w+", 0).alias("data_type"),
        )
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Return one row per device, window start and failed data quality check, with the number of affected rows."""
    has_finite_means = is_finite("avg_temperature") & is_finite("avg_event_duration")
    violation_counts = {
        "null_device": F.count_if(F.col("device_id").isNull()),
        "bad_bounds": F.count_if(~_is_whole_minute()),
        "bad_label": F.count_if(
            F.col("window_start") != minute_label(_WINDOW_START_FIELD)
        ),
        "bad_mean": F.count_if(~has_finite_means.eqNullSafe(True)),
        "bad_count": F.count_if(F.col("num_events") < 1),
        "repeated": F.when(F.count("*") > 1, F.count("*")),
    }
    keys = ["device_id", "start_time"]
    per_window = windows.withColumn("start_time", F.col(_WINDOW_START_FIELD)).groupBy(
        *keys
    )
    violations = per_window.agg(
        *[count.alias(name) for name, count in violation_counts.items()]
    )
    return violations.unpivot(
        keys, list(violation_counts), "problem", "num_rows"
    ).filter(F.col("num_rows") > 0)


def find_invalid_windows(windows: DataFrame) -> DataFrame:
    """Return the distinct unrepairable rows: those with no events or that do not span exactly one aligned minute."""
    return windows.filter(~_is_valid_window()).distinct()


def repair_windows(windows: DataFrame) -> DataFrame:
    """Deduplicate valid windows and merge them into one correctly labelled row per device and minute."""
    per_window = _get_distinct_valid_windows(windows).groupBy("device_id", "start_time")
    merged = per_window.agg(
        *[_weighted_mean(name) for name in WINDOW_MEAN_COLUMNS],
        F.sum("num_events").alias("num_events"),
    )
    return to_minute_rows(
        merged, F.col("start_time"), add_seconds("start_time", MINUTE)
    )


def build_temperature_series(windows: DataFrame) -> DataFrame:
    """Repair the table and return one temperature per device and minute, dropping null devices and temperatures."""
    series = repair_windows(windows).select(
        "device_id", _WINDOW_START_FIELD, "avg_temperature"
    )
    return series.filter(
        F.col("device_id").isNotNull() & F.col("avg_temperature").isNotNull()
    )


def roll_up(windows: DataFrame) -> DataFrame:
    """Roll up to hourly and daily grain per device and for the fleet, weighting means by event count."""
    sums = {"num_events": F.col("num_events")}
    for name in WINDOW_MEAN_COLUMNS:
        sums |= {
            f"{name}_sum": finite(name) * F.col("num_events"),
            f"{name}_weight": _mean_weight(name),
        }

    scope = F.when(F.grouping("device_id") == 1, "fleet").otherwise("device")
    minute_totals = (
        _get_distinct_valid_windows(windows)
        .groupingSets(
            [["device_id", "start_time"], ["start_time"]], "device_id", "start_time"
        )
        .agg(
            scope.alias("scope"),
            *[F.sum(value).alias(name) for name, value in sums.items()],
        )
        .withColumns(
            {
                "hour": floor_time("start_time", HOUR),
                "day": floor_time("start_time", DAY),
            }
        )
    )
    scope_keys = ["scope", "device_id"]
    periods = minute_totals.groupingSets(
        [[*scope_keys, "hour"], [*scope_keys, "day"]], *scope_keys, "hour", "day"
    ).agg(
        F.sum("num_events").alias("num_events"),
        F.count("*").alias("active_minutes"),
        *[
            (F.sum(f"{name}_sum") / F.sum(f"{name}_weight")).alias(name)
            for name in WINDOW_MEAN_COLUMNS
        ],
    )
    return periods.select(
        "scope",
        F.when(F.col("hour").isNull(), "day").otherwise("hour").alias("grain"),
        "device_id",
        F.coalesce("hour", "day").alias("period_start"),
        "num_events",
        "active_minutes",
        *WINDOW_MEAN_COLUMNS,
    )


def fill_gaps(series: DataFrame, max_missing: int = 5) -> DataFrame:
    """Linearly interpolate gaps of up to ``max_missing`` minutes in the output of ``build_temperature_series``."""
    points = series.withColumn("point", F.struct("start_time", "avg_temperature"))
    with_next = with_next_value(
        points, device_time_ordering("start_time", DAY), "point", "next"
    )
    minutes_to_next = (seconds_between("start_time", "next.start_time") / MINUTE).cast(
        "bigint"
    )
    num_missing = F.when(
        minutes_to_next <= max_missing + 1, minutes_to_next - 1
    ).otherwise(0)
    step = F.col("step")
    temperature = F.col("avg_temperature")
    interpolated = (
        temperature
        + (F.col("next.avg_temperature") - temperature) * step / minutes_to_next
    )
    return with_next.withColumn(
        "step", F.explode(F.sequence(F.lit(0), num_missing))
    ).select(
        "device_id",
        add_seconds("start_time", step * MINUTE).alias("start_time"),
        F.when(step > 0, interpolated).otherwise(temperature).alias("avg_temperature"),
        (step > 0).alias("interpolated"),
    )


def _is_whole_minute() -> Column:
    is_aligned = F.col(_WINDOW_START_FIELD) == floor_time(_WINDOW_START_FIELD, MINUTE)
    return (
        is_aligned
        & (F.col("time_window.end_time") == add_seconds(_WINDOW_START_FIELD, MINUTE))
    ).eqNullSafe(True)


def _is_valid_window() -> Column:
    return _is_whole_minute() & (F.col("num_events") >= 1)


def _get_distinct_valid_windows(windows: DataFrame) -> DataFrame:
    valid_windows = windows.filter(_is_valid_window()).select(
        "device_id",
        _WINDOW_START_FIELD,
        *WINDOW_MEAN_COLUMNS,
        "num_events",
        "window_start",
    )
    return valid_windows.distinct()


def _mean_weight(mean_col: str) -> Column:
    return F.when(is_finite(mean_col), F.col("num_events"))


def _weighted_mean(mean_col: str) -> Column:
    # Weighting can introduce floating-point rounding error, so skip it for equal means to keep the repair idempotent.
    mean = finite(mean_col)
    weighted = F.sum(mean * F.col("num_events")) / F.sum(_mean_weight(mean_col))
    return (
        F.when(F.min(mean) == F.max(mean), F.min(mean))
        .otherwise(weighted)
        .alias(mean_col)
    )
