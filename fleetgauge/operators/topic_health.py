"""Topic health metrics: partition load, duplicate deliveries, messages dropped by landing filters, and statuses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numbers import or_zero
from fleetgauge.functions.payload import fingerprint, decode_key
from fleetgauge.functions.times import HOUR, floor_time, seconds_between, utc_date
from fleetgauge.operators.codec import LANDING_FILTERS, decode, first_failed_filter
from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.offsets import count_offset_runs
from fleetgauge.schemas import ERROR, STATUSES
from fleetgauge.workspace import materialize


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute each partition's share of messages, offset gaps and most frequent key."""
    per_key = messages.groupBy("partition_id", _device_id()).agg(
        F.count("*").alias("sent"),
        F.min("msg_offset").alias("first"),
        F.max("msg_offset").alias("last"),
    )
    count_desc_sort_key = F.struct((-F.col("sent")).alias("negated_count"), "device_id")
    partitions = per_key.groupBy("partition_id").agg(
        F.sum("sent").alias("num_messages"),
        F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"),
        F.min(F.when(F.col("device_id").isNotNull(), count_desc_sort_key)).alias("top"),
    )
    num_messages = F.col("num_messages")
    return partitions.join(count_offset_runs(messages), "partition_id").select(
        "partition_id",
        "num_messages",
        (num_messages / messages.agg(F.count("*")).scalar()).alias("message_share"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") - num_messages + 1).alias(
            "missing_offsets"
        ),
        (F.col("num_runs") - 1).alias("num_holes"),
        F.col("top.device_id").alias("top_device"),
        or_zero(-F.col("top.negated_count")).alias("top_device_messages"),
    )


def find_heavy_hitters(messages: DataFrame, min_percent: int = 5) -> DataFrame:
    """Find devices that sent at least ``min_percent`` of an hour's keyed messages.

    Counts are exact because map-side aggregation makes them no more expensive than a sketch.
    """
    keyed = messages.select(
        floor_time("broker_time", HOUR).alias("hour_start"), _device_id()
    ).dropna()
    device_counts = materialize(
        keyed.groupBy("hour_start", "device_id").agg(
            F.count("*").alias("approx_messages")
        )
    )
    hourly_totals = device_counts.groupBy("hour_start").agg(
        F.count("*").alias("num_rows"), F.sum("approx_messages").alias("hour_messages")
    )
    is_heavy_hitter = (
        F.col("approx_messages") * 100 >= F.col("hour_messages") * min_percent
    )
    return (
        join_summaries(device_counts, materialize(hourly_totals), ["hour_start"])
        .filter(is_heavy_hitter)
        .drop("num_rows")
    )


def count_duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Count duplicate payloads per device, with the longest interval between a payload's first and last delivery."""
    payload_stats = (
        messages.filter(F.length("msg_value") > 0)
        .groupBy(_device_id(), fingerprint(F.col("msg_value")))
        .agg(
            F.count("*").alias("copies"),
            seconds_between(F.min("broker_time"), F.max("broker_time")).alias("spread"),
        )
    )
    return payload_stats.groupBy("device_id").agg(
        F.sum("copies").alias("num_messages"),
        F.count("*").alias("num_distinct"),
        (F.sum("copies") - F.count("*")).alias("extra_copies"),
        F.max("copies").alias("max_copies"),
        F.max("spread").alias("max_spread_seconds"),
    )


def count_filtered_messages(messages: DataFrame) -> DataFrame:
    """Count the messages dropped by each landing filter, per device and arrival date."""
    classified = decode(messages).withColumns(
        {"date": utc_date("broker_time"), "failed": first_failed_filter()}
    )
    is_accepted = F.col("failed").isNull()
    return classified.groupBy("device_id", "date").agg(
        F.count("*").alias("num_messages"),
        *[F.count_if(F.col("failed") == name).alias(name) for name in LANDING_FILTERS],
        F.count_if(is_accepted).alias("num_accepted"),
        F.count_if(is_accepted & F.col("event_time").isNull()).alias(
            "accepted_untimed"
        ),
        (F.count("failed") / F.count("*")).alias("loss_share"),
    )


def count_events_by_status(messages: DataFrame) -> DataFrame:
    """Count events by status per device and hour.

    Also count error statuses that pass the landing filter because of their casing or surrounding spaces.
    """
    status = F.col("status")
    is_error_variant = (status != ERROR) & status.rlike(rf"(?i)\A *{ERROR} *\z")
    timestamped_events = decode(messages).filter(F.col("event_time").isNotNull())
    return timestamped_events.groupBy(
        "device_id", floor_time("event_time", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("num_events"),
        *[F.count_if(status == name).alias(f"num_{name}") for name in STATUSES],
        F.count_if(status.isNull() | ~status.isin(*STATUSES)).alias("num_other"),
        (F.count_if(status == ERROR) / F.count("*")).alias("error_share"),
        F.count_if(is_error_variant).alias("disguised_errors"),
    )


def _device_id() -> Column:
    return decode_key(F.col("msg_key")).alias("device_id")
