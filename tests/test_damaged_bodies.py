"""Test decoding against a strict JSON parser on thousands of truncated or corrupted synthetic payloads."""

import json
import math
from collections.abc import Iterator
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.functions import payload
from fleetgauge.functions.times import MAX_EPOCH, MIN_EPOCH
from fleetgauge.operators.codec import decode
from tests.building import body, make_messages_df
from tests.comparing import assert_same_rows

pytestmark = pytest.mark.usefixtures("side_by_side")

VALID_BODIES = [
    body(1.5, 10.25, 21.5),
    body(1.5, status="ü"),
    body(1, duration="NaN", temperature="25.5", status='a"\\ü'),
    b'{"status":"ok","temperature":{"c":[1,null]},"event_duration":-1e2,"more":{"status":"x"},"timestamp":true}',
]
JSON_TYPES = {
    type(None): "null",
    str: "string",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def generate_corrupted_bodies() -> Iterator[bytes]:
    """Yield each valid body truncated, with a byte deleted, and with a byte inserted at every position but the end."""
    for original in VALID_BODIES:
        for index in range(len(original)):
            yield original[:index]
            yield original[:index] + original[index + 1 :]
            yield from (
                original[:index] + bytes([byte]) + original[index:]
                for byte in b'"\\,:{[0.x\n\xe2'
            )


def parse_json_object(raw_body: bytes) -> dict | None:
    """Parse the JSON object at the start of a body, or return None if there is no complete, well-formed object."""
    try:
        value, _ = json.JSONDecoder(parse_int=float).raw_decode(
            raw_body.decode(errors="replace").lstrip()
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def build_expected_event(fields: dict) -> tuple:
    def to_float32(value) -> float | None:
        if not isinstance(value, float) and value not in (
            "NaN",
            "Infinity",
            "-Infinity",
        ):
            return None
        return (
            math.copysign(math.inf, float(value))
            if abs(float(value)) > 3.5e38
            else float(np.float32(value))
        )

    epoch = fields.get("timestamp")
    is_valid_epoch = isinstance(epoch, float) and MIN_EPOCH <= epoch <= MAX_EPOCH
    event_time = (
        datetime(1970, 1, 1) + timedelta(seconds=int(epoch)) if is_valid_epoch else None
    )
    return (
        event_time,
        to_float32(fields.get("event_duration")),
        to_float32(fields.get("temperature")),
        fields.get("status"),
    )


def test_decoded_events_match_reference_parser(spark):
    decoded_df = decode(make_messages_df(spark, generate_corrupted_bodies()))
    expected = [
        (raw_body, *build_expected_event(parse_json_object(raw_body) or {}))
        for raw_body in generate_corrupted_bodies()
    ]
    assert_same_rows(
        decoded_df.select(
            "msg_value", "event_time", "event_duration", "temperature", "status"
        ),
        expected,
    )


def test_field_types_and_parse_failures_match_reference_parser(spark):
    field_names = [*payload.NUMERIC_FIELDS, "status"]
    body_col = F.col("msg_value")
    type_cols = [
        payload.json_type(
            payload.get_token(payload.parse_field_tokens(body_col, field_names), name)
        )
        for name in field_names
    ]
    result_df = make_messages_df(spark, generate_corrupted_bodies()).select(
        body_col, payload.parse_token_map(body_col).isNull(), *type_cols
    )
    expected = [
        (
            raw_body,
            fields is None,
            *[JSON_TYPES[type((fields or {}).get(name))] for name in field_names],
        )
        for raw_body in generate_corrupted_bodies()
        for fields in [parse_json_object(raw_body)]
    ]
    assert_same_rows(result_df, expected)
