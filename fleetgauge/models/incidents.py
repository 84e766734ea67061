"""Fleet incident detection: periods in which far more devices than usual show the same symptom."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import finite, or_zero
from fleetgauge.functions.times import DAY, add_seconds, floor_time, seconds_between
from fleetgauge.operators.codec import decode
from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.sequences import (
    Ordering,
    device_time_ordering,
    with_next_value,
    with_running_max,
    with_running_sums,
)
from fleetgauge.operators.timelines import MAX_EXPECTED_TEMPERATURE
from fleetgauge.schemas import ERROR, EVENT_COLUMNS
from fleetgauge.workspace import materialize

# Likely cause of an incident, keyed by its main symptom.
CAUSES = {
    "errors": "shared software or service fault",
    "overheating": "ambient heat or failed cooling",
    "clock_ahead": "faulty time source",
    "clock_behind": "delayed uploads or faulty time source",
    "clock_reset": "restarts without a time source",
    "silence": "network or power outage",
}
HEAT_AND_ERRORS_CAUSE = "failures caused by heat"

CLOCK_TOLERANCE_SECONDS = 120

# A reset clock restarts from the Unix epoch (1970).
CLOCK_RESET_CUTOFF = datetime(1971, 1, 1, tzinfo=UTC)

# A device is affected in a slot if both the count and the fraction of its events with the symptom reach these minimums.
MIN_EVENTS_PER_SLOT = 2
MIN_EVENT_SHARE = 0.25


def discover_incidents(
    messages: DataFrame,
    readings: DataFrame,
    slot_seconds: int = 600,
    min_devices: int = 3,
    min_odds_ratio: float = 3.0,
    min_evidence: float = 8.0,
) -> DataFrame:
    """Return one row per incident, with its time range, symptoms, affected device count and likely cause.

    An outbreak is a time slot in which a symptom affects at least ``min_devices``, its odds among active devices are
    at least ``min_odds_ratio`` times the baseline, and the binomial log-likelihood ratio (``evidence``) is at least
    ``min_evidence``. An outbreak spans its slot, except for silence, which runs from the affected devices' median
    last-seen time to their median recovery time. Overlapping or adjacent outbreaks are merged into one incident.

    Archived readings from clocks reset to 1970 have no usable timestamp, so they form one row with a null time range.
    """
    observations = materialize(_build_observations(messages, readings, slot_seconds))
    slot_rates = _compute_slot_rates(observations)
    rate = F.col("num_affected") / F.col("num_observed")
    baseline = F.col("usual_share")
    is_elevated = rate * (1 - baseline) >= baseline * (1 - rate) * min_odds_ratio
    kl_divergence = or_zero(rate * F.log(rate / baseline)) + or_zero(
        (1 - rate) * F.log((1 - rate) / (1 - baseline))
    )
    scored = slot_rates.withColumns(
        {"share": rate, "evidence": F.col("num_observed") * kl_divergence}
    )
    outbreaks = scored.filter(
        (F.col("num_affected") >= min_devices)
        & is_elevated
        & (F.col("evidence") >= min_evidence)
    )
    outbreaks = materialize(_assign_incident_ids(materialize(outbreaks), slot_seconds))

    affected = (
        _unpivot_symptoms(observations)
        .filter("affected")
        .select("device_id", "slot", "symptom")
    )
    incident_devices = join_summaries(
        affected, outbreaks, ["slot", "symptom"], "num_affected"
    )
    device_counts = incident_devices.groupBy("incident").agg(
        F.count_distinct("device_id").alias("num_devices")
    )
    summary = outbreaks.groupBy("incident").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.array_sort(F.collect_set("symptom")).alias("symptoms"),
        F.max(F.struct("evidence", "symptom"))["symptom"].alias("main_symptom"),
        F.max("share").alias("peak_share"),
        F.sum("evidence").alias("evidence"),
    )
    resets = _find_archived_clock_resets(readings).filter(
        F.col("num_devices") >= min_devices
    )
    incidents = summary.join(device_counts, "incident").unionByName(
        resets, allowMissingColumns=True
    )
    return incidents.select(
        "started_at",
        "ended_at",
        F.array_join("symptoms", ",").alias("symptoms"),
        "main_symptom",
        _likely_cause().alias("likely_cause"),
        "num_devices",
        "peak_share",
        "evidence",
    )


def _is_clock_reset() -> Column:
    return F.col("event_time") < F.lit(CLOCK_RESET_CUTOFF)


def _find_archived_clock_resets(readings: DataFrame) -> DataFrame:
    device_count = readings.filter(_is_clock_reset()).agg(
        F.count_distinct("device_id").alias("num_devices")
    )
    return device_count.withColumns(
        {"symptoms": F.lit(["clock_reset"]), "main_symptom": F.lit("clock_reset")}
    )


def _build_observations(
    messages: DataFrame, readings: DataFrame, slot_seconds: int
) -> DataFrame:
    """Return last-seen and next-seen times and symptom flags (null if unknown) for each active device and slot.

    Messages are bucketed by broker time because device clocks may be wrong. A replay of an archived event counts
    only as activity. The archive has neither errors nor broker times, so it can only show overheating and silence.
    """
    is_overheating = finite("temperature") > MAX_EXPECTED_TEMPERATURE
    lag = seconds_between("event_time", "broker_time")
    flags = {
        "overheating": is_overheating,
        "errors": F.col("status") == ERROR,
        "clock_ahead": lag < -CLOCK_TOLERANCE_SECONDS,
        "clock_behind": (lag > CLOCK_TOLERANCE_SECONDS) & ~_is_clock_reset(),
        "clock_reset": _is_clock_reset(),
    }
    event_hash = F.xxhash64(*EVENT_COLUMNS)

    def count_by_slot(
        events: DataFrame, time_col: str, dimensions: dict[str, Column]
    ) -> DataFrame:
        keys = [
            floor_time(time_col, slot_seconds).alias("slot"),
            *[expr.alias(name) for name, expr in dimensions.items()],
        ]
        groups = events.filter(F.col("device_id").isNotNull()).groupBy(
            "device_id", *keys
        )
        return groups.agg(
            F.count("*").alias("events"),
            F.min(time_col).alias("first_sign"),
            F.max(time_col).alias("last_sign"),
        )

    # Only late messages can be replays, so only those are keyed by event hash and looked up in the archive.
    replay_key = {"suspect": F.when(lag > CLOCK_TOLERANCE_SECONDS, event_hash)}
    live = materialize(
        count_by_slot(decode(messages), "broker_time", flags | replay_key)
    )
    archived_hashes = readings.select(
        event_hash.alias("suspect"), F.lit(True).alias("replayed")
    ).distinct()
    late = live.filter(F.col("suspect").isNotNull()).join(
        archived_hashes, "suspect", "left"
    )
    late = late.withColumns(
        {name: F.when(F.col("replayed").isNull(), F.col(name)) for name in flags}
    ).drop("replayed")
    archived = count_by_slot(
        readings.filter(~_is_clock_reset()),
        "event_time",
        {"overheating": is_overheating},
    )
    counts = (
        live.filter(F.col("suspect").isNull())
        .unionByName(late)
        .unionByName(archived, allowMissingColumns=True)
    )

    def has_symptom(name: str) -> Column:
        num_evaluated = F.sum(F.when(F.col(name).isNotNull(), F.col("events")))
        threshold = F.greatest(
            MIN_EVENT_SHARE * num_evaluated, F.lit(MIN_EVENTS_PER_SLOT)
        )
        return (F.sum(F.col(name).cast("int") * F.col("events")) >= threshold).alias(
            name
        )

    time_bounds = [
        F.min("first_sign").alias("first_sign"),
        F.max("last_sign").alias("last_sign"),
    ]
    slots = counts.groupBy("device_id", "slot").agg(
        *time_bounds, *map(has_symptom, flags)
    )
    slots = with_next_value(
        slots, device_time_ordering("slot", DAY), "first_sign", "next_sign"
    )

    # Flag silence if the device sends nothing in the next slot. The flag is null until that slot is complete.
    next_slot_end = add_seconds("slot", 2 * slot_seconds)
    max_broker_micros = live.agg(F.unix_micros(F.max("last_sign"))).first()[0]
    is_next_slot_complete = (
        F.lit(True)
        if max_broker_micros is None
        else F.unix_micros(next_slot_end) <= max_broker_micros
    )
    return slots.withColumn(
        "silence",
        F.when(
            is_next_slot_complete,
            ~(F.col("next_sign") < next_slot_end).eqNullSafe(True),
        ),
    )


def _unpivot_symptoms(observations: DataFrame) -> DataFrame:
    unpivoted = observations.unpivot(
        ["device_id", "slot", "last_sign", "next_sign"],
        list(CAUSES),
        "symptom",
        "affected",
    )
    return unpivoted.filter(F.col("affected").isNotNull())


def _compute_slot_rates(observations: DataFrame) -> DataFrame:
    """Count observed and affected devices per slot and symptom.

    Also adds the affected devices' median last-seen and next-seen times, and the symptom's baseline rate.
    """
    counts = [
        F.count("*").alias("num_observed"),
        F.count_if("affected").alias("num_affected"),
    ]
    affected_times = {
        name: F.when(F.col("affected"), F.col(name))
        for name in ("last_sign", "next_sign")
    }
    medians = [
        F.percentile_approx(timestamp, 0.5).alias(name)
        for name, timestamp in affected_times.items()
    ]
    slots = (
        _unpivot_symptoms(observations)
        .groupBy("slot", "symptom")
        .agg(*counts, *medians)
    )
    baseline_rate = ((F.sum("num_affected") + 0.5) / (F.sum("num_observed") + 1)).alias(
        "usual_share"
    )
    symptom_baselines = slots.groupBy("symptom").agg(baseline_rate)
    return slots.join(F.broadcast(symptom_baselines), "symptom")


def _assign_incident_ids(outbreaks: DataFrame, slot_seconds: int) -> DataFrame:
    """Add each outbreak's start and end, and assign overlapping or adjacent outbreaks the same incident ID."""
    is_silence = F.col("symptom") == "silence"
    slot_end = add_seconds("slot", slot_seconds)
    # Devices that never report again are only known to have missed the next slot, so default to its end.
    recovered_at = F.coalesce("next_sign", add_seconds(slot_end, slot_seconds))
    intervals = outbreaks.withColumn(
        "started_at", F.when(is_silence, F.col("last_sign")).otherwise(F.col("slot"))
    )
    intervals = intervals.withColumn(
        "ended_at", F.when(is_silence, recovered_at).otherwise(slot_end)
    )
    ordering = Ordering([], ["started_at", "symptom"], [floor_time("started_at", DAY)])
    is_new_incident = ~(F.col("started_at") <= F.col("ended_at_before")).eqNullSafe(
        True
    )
    flagged = materialize(
        with_running_max(intervals, ordering, "ended_at").withColumn(
            "opens", is_new_incident.cast("int")
        )
    )
    return with_running_sums(flagged, ordering, "opens").withColumn(
        "incident", F.col("opens_before") + F.col("opens")
    )


def _likely_cause() -> Column:
    has_heat_and_errors = F.array_contains(
        "symptoms", "overheating"
    ) & F.array_contains("symptoms", "errors")
    cause = F.when(has_heat_and_errors, HEAT_AND_ERRORS_CAUSE)
    for symptom, description in CAUSES.items():
        cause = cause.when(F.col("main_symptom") == symptom, description)
    return cause
