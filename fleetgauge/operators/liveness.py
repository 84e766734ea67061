"""Detect inactive devices incrementally from batches of heartbeats, which may arrive out of order.

The state consists only of *gaps*: a device's inactive periods, the time before its first heartbeat and the time since
its last. A new heartbeat can only shorten or split a gap, so no other state is needed. Gaps are keyed by device and
end time, ``resumed_at``. The start time, ``last_seen``, only moves forward. A null start or end means unbounded.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import floor_time, seconds_between

SILENCE_TIMEOUT_SECONDS = 600

GAP_SCHEMA = (
    "device_id string, last_seen timestamp, resumed_at timestamp, silent boolean"
)
GAP_KEY = ("device_id", "resumed_at")


def compute_active_spans(
    heartbeats: DataFrame, timeout_seconds: int = SILENCE_TIMEOUT_SECONDS
) -> DataFrame:
    """Return each device's first and last heartbeat time per time bucket.

    Buckets are ``timeout_seconds`` long, so no gap within a bucket can exceed the timeout.
    """
    buckets = heartbeats.groupBy(
        "device_id", floor_time("broker_time", timeout_seconds).alias("slot")
    )
    return buckets.agg(
        F.min("broker_time").alias("first"), F.max("broker_time").alias("last")
    ).drop("slot")


def current_gaps(versions: DataFrame) -> DataFrame:
    """Return the latest version of each gap."""
    gaps = versions.groupBy(*GAP_KEY).agg(
        F.max(F.struct("last_seen", "silent")).alias("newest")
    )
    return gaps.select("device_id", "newest.last_seen", "resumed_at", "newest.silent")


def compute_gap_updates(
    spans: DataFrame,
    stored_gaps: DataFrame,
    timeout_seconds: int = SILENCE_TIMEOUT_SECONDS,
) -> DataFrame:
    """Return the gaps created, shortened or timed out by new spans from ``compute_active_spans``.

    Open gaps time out as the latest fleet-wide heartbeat time advances. If a late heartbeat shortens a timed-out
    gap to within the timeout, the gap is emitted with ``silent`` set to false, which retracts it.
    """
    last_seen = F.col("last_seen")
    resumed_at = F.col("resumed_at")
    # Seed each device with one unbounded gap, which any stored version of its open gap supersedes.
    initial_gaps = spans.select("device_id", F.lit(False).alias("silent"))
    gaps = current_gaps(stored_gaps.unionByName(initial_gaps, allowMissingColumns=True))
    gaps = gaps.filter(F.col("silent") | last_seen.isNull() | resumed_at.isNull())
    is_outside_gap = (F.col("last") <= last_seen) | (F.col("first") >= resumed_at)
    overlapping_spans = spans.join(gaps, "device_id").filter(
        ~is_outside_gap.eqNullSafe(True)
    )

    previous_heartbeat = F.coalesce(
        F.lag("last").over(Window.partitionBy(*GAP_KEY).orderBy("first")), last_seen
    )
    new_gaps = overlapping_spans.select(
        "device_id",
        previous_heartbeat.alias("last_seen"),
        F.col("first").alias("resumed_at"),
    )
    new_gaps = new_gaps.filter(
        last_seen.isNull() | (seconds_between(last_seen, resumed_at) > timeout_seconds)
    )
    shortened_gaps = overlapping_spans.groupBy(*GAP_KEY).agg(
        F.max("last").alias("last_seen")
    )

    latest_heartbeat = (
        spans.select("last")
        .union(stored_gaps.select(last_seen))
        .agg(F.max("last"))
        .scalar()
    )
    exceeds_timeout = (
        seconds_between(last_seen, F.coalesce(resumed_at, latest_heartbeat))
        > timeout_seconds
    ).eqNullSafe(True)
    timed_out_gaps = stored_gaps.filter(
        resumed_at.isNull() & ~F.col("silent") & exceeds_timeout
    ).drop("silent")
    return current_gaps(
        new_gaps.unionByName(shortened_gaps)
        .unionByName(timed_out_gaps)
        .withColumn("silent", exceeds_timeout)
    )
