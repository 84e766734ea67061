"""Explicit schemas for the topic and stored tables.

Readers always use these instead of schema inference, which is unavailable for streams and empty tables
and would parse the partition value of device ``007`` as the integer 7.
"""

MESSAGE_SCHEMA = "partition_id bigint, msg_offset bigint, broker_time timestamp, msg_key binary, msg_value binary"
MESSAGE_COLUMNS = ("partition_id", "msg_offset", "broker_time", "msg_key", "msg_value")
POSITION_COLUMNS = ("partition_id", "msg_offset")

# The epoch timestamp must be a double: 32-bit floats have only 128-second resolution for present-day dates.
BODY_SCHEMA = "timestamp double, temperature float, event_duration float, status string"

MEASUREMENT_SCHEMA = (
    "event_time timestamp, event_duration float, temperature float, status string"
)
EVENT_SCHEMA = f"device_id string, {MEASUREMENT_SCHEMA}"
EVENT_COLUMNS = ("device_id", "event_time", "event_duration", "temperature", "status")

WINDOW_BOUNDS_TYPE = "struct<start_time: timestamp, end_time: timestamp>"
WINDOW_MEAN_COLUMNS = ("avg_temperature", "avg_event_duration")
MINUTE_WINDOW_SCHEMA = (
    f"device_id string, time_window {WINDOW_BOUNDS_TYPE}, "
    "avg_temperature double, avg_event_duration double, num_events bigint, window_start string"
)
MINUTE_WINDOW_COLUMNS = (
    "device_id",
    "time_window",
    "avg_temperature",
    "avg_event_duration",
    "num_events",
    "window_start",
)

PERCENTILE_REPORT_SCHEMA = "device_id string, date date, event_duration_p95 float"

CONSUMER_BATCH_SCHEMA = (
    "job_name string, batch_id bigint, partition_id bigint, from_offset bigint, until_offset bigint, "
    "started_at timestamp, committed_at timestamp"
)

CONTRACT_RULE_SCHEMA = (
    "rule_id bigint, contract_version string, field_role string, field_name string, field_type string, "
    "field_format string, allowed_values array<string>"
)

# Valid device statuses.
OK, WARNING, ERROR = STATUSES = ("ok", "warning", "error")

# Names of the two core streams, as they appear in the batch log and in the stream metrics.
RAW_WRITER = "raw_writer"
WINDOW_AGGREGATOR = "window_aggregator"
