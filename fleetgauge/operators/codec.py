"""Decode topic messages into device events and encode them back. All functions support batch and streaming input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions import payload
from fleetgauge.functions.numbers import or_zero
from fleetgauge.functions.times import MAX_EPOCH, MICROS_PER_SECOND, from_epoch
from fleetgauge.schemas import ERROR, EVENT_COLUMNS, MESSAGE_COLUMNS, POSITION_COLUMNS

# Landing filters, in evaluation order.
LANDING_FILTERS = ("no_temperature", "no_duration", "no_status", "error_status")

_ISO_INSTANT_PATTERN = (
    r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(?:\.\d+)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"
)
_DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated only once per row.

    With a plain ``withColumn``, Catalyst inlines the expression into every pushed-down filter, which would
    parse each body four times. Wrapping it in a generator blocks predicate pushdown on that column.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def decode(messages: DataFrame) -> DataFrame:
    """Add the decoded event columns and ``epoch``, the raw timestamp sent by the device.

    Empty keys, malformed bodies and fields of the wrong type decode to null. Event times are truncated to seconds.
    """
    body = F.col("msg_value")
    typed = F.col("_typed")
    tokens = F.col("_tokens")
    reparsed_tokens = F.when(
        payload.needs_reparse(typed),
        payload.parse_field_tokens(body, payload.NUMERIC_FIELDS),
    )
    parsed = messages.withColumn("_typed", payload.parse_typed_fields(body)).withColumn(
        "_tokens", reparsed_tokens
    )

    def get_numeric_field(name: str) -> Column:
        return F.when(
            tokens.isNull() | payload.is_numeric_token(payload.get_token(tokens, name)),
            typed[name],
        )

    epoch = get_numeric_field("timestamp")
    event = F.struct(
        epoch.alias("epoch"),
        from_epoch(epoch).alias("event_time"),
        get_numeric_field("event_duration").alias("event_duration"),
        get_numeric_field("temperature").alias("temperature"),
        F.when(~payload.is_malformed(tokens), typed["status"]).alias("status"),
    )
    device_id = payload.decode_key(F.col("msg_key")).alias("device_id")
    return with_column_evaluated_once(parsed, "_event", event).select(
        *messages.columns, device_id, "_event.*"
    )


def first_failed_filter() -> Column:
    """Return the name of the first landing filter a decoded event fails, or null if it passes all of them.

    The status is compared to ``error`` exactly. Null device IDs, null event times, NaN and unknown statuses pass.
    """
    return (
        F.when(F.col("temperature").isNull(), "no_temperature")
        .when(F.col("event_duration").isNull(), "no_duration")
        .when(F.col("status").isNull(), "no_status")
        .when(F.col("status") == ERROR, "error_status")
    )


def accepted(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those that have both measures and a status other than ``error``."""
    return decode(messages).filter(first_failed_filter().isNull())


def rejected(messages: DataFrame) -> DataFrame:
    """Return the messages that ``accepted`` drops, with their original bytes and the rejection reason."""
    body_bytes = or_zero(F.length("msg_value")).cast("bigint")
    all_fields_null = (
        F.coalesce("epoch", "temperature", "event_duration").isNull()
        & F.col("status").isNull()
    )
    reason = (
        F.when(body_bytes == 0, "empty_body")
        .when(
            all_fields_null & payload.parse_token_map(F.col("msg_value")).isNull(),
            "malformed",
        )
        .otherwise(first_failed_filter())
    )
    rejected_messages = decode(messages).filter(first_failed_filter().isNotNull())
    return rejected_messages.select(
        *MESSAGE_COLUMNS,
        "device_id",
        reason.alias("reason"),
        body_bytes.alias("body_bytes"),
    )


def recovered(messages: DataFrame) -> DataFrame:
    """Return events that are complete and valid only after correcting a known firmware bug.

    Handles timestamps sent as ISO 8601 strings or epoch milliseconds, and measures sent as quoted
    decimals. Only messages that did not decode completely are reparsed.
    """
    measures = ("temperature", "event_duration")
    is_incomplete = (
        F.col("event_time").isNull()
        | F.col("temperature").isNull()
        | F.col("event_duration").isNull()
    )
    tokens = payload.parse_field_tokens(F.col("msg_value"), payload.NUMERIC_FIELDS)
    incomplete_events = with_column_evaluated_once(
        decode(messages).filter(is_incomplete), "tokens", tokens
    )

    def get_string_field(name: str) -> Column:
        return payload.string_content(payload.get_token(F.col("tokens"), name))

    repairs = F.struct(
        F.coalesce(
            _parse_iso_timestamp(get_string_field("timestamp")),
            _parse_epoch_millis(F.col("epoch")),
        ).alias("event_time"),
        *[
            _parse_quoted_number(get_string_field(name)).alias(name)
            for name in measures
        ],
    )
    repaired = with_column_evaluated_once(
        incomplete_events, "repairs", repairs
    ).withColumns(
        {
            **{
                name: F.coalesce(name, f"repairs.{name}")
                for name in ("event_time", *measures)
            },
            "time_repaired": F.col("repairs.event_time").isNotNull(),
            "values_repaired": F.coalesce(
                *[f"repairs.{name}" for name in measures]
            ).isNotNull(),
        }
    )
    is_valid = F.col("event_time").isNotNull() & first_failed_filter().isNull()
    return repaired.filter(
        (F.col("time_repaired") | F.col("values_repaired")) & is_valid
    ).select(*POSITION_COLUMNS, *EVENT_COLUMNS, "time_repaired", "values_repaired")


def encode(events: DataFrame) -> DataFrame:
    """Serialize each event to the device wire format: a binary ``msg_key`` and a standard JSON ``msg_value``."""
    epoch = (
        F.unix_micros("event_time").cast("decimal(19, 0)") / MICROS_PER_SECOND
    ).cast("decimal(19, 6)")
    body = F.struct(epoch.alias("timestamp"), "temperature", "event_duration", "status")
    return events.select(
        F.col("device_id").cast("binary").alias("msg_key"),
        F.to_json(body, {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("msg_value"),
    )


def _parse_iso_timestamp(text: Column) -> Column:
    local_datetime = F.regexp_extract(text, _ISO_INSTANT_PATTERN, 1)
    utc_offset = F.regexp_extract(text, _ISO_INSTANT_PATTERN, 2)
    timestamp = F.concat(local_datetime, utc_offset).try_cast("timestamp")
    return F.when(
        text.rlike(_ISO_INSTANT_PATTERN), from_epoch(F.unix_seconds(timestamp))
    )


def _parse_epoch_millis(epoch: Column) -> Column:
    is_millis = (epoch > MAX_EPOCH) & (epoch <= MAX_EPOCH * 1000 + 999)
    return F.when(is_millis, F.timestamp_seconds(F.floor(F.floor(epoch) / 1000)))


def _parse_quoted_number(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("float"))
