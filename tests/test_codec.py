"""Test message decoding, filtering, repair and encoding. All payloads, including corrupt ones, are synthetic."""

import json
import math
from datetime import datetime

import pytest

from fleetgauge.operators import codec
from fleetgauge.plans.messages.queries import publish_event_messages
from tests.building import START, at, body, make_table_df, make_messages_df
from tests.comparing import assert_same_rows, collect_rows, fetch_sql_rows

pytestmark = pytest.mark.usefixtures("side_by_side")


def assert_outcomes(spark, operator, columns, cases):
    """Check the operator against (payload, expected column values) cases, where None means no output row."""
    result_df = operator(
        make_messages_df(spark, [payload for payload, _ in cases])
    ).select("msg_offset", *columns)
    assert_same_rows(
        result_df,
        [(offset, *row) for offset, (_, row) in enumerate(cases) if row is not None],
    )


def test_malformed_or_non_object_payloads_decode_to_nulls(spark):
    payloads = [
        None,
        b"",
        b"not json",
        b"null",
        b"7",
        b"\xff\xfe",
        body(0)[:-1],
        b"[" + body(0) + b"]",
    ]
    columns = ["event_time", "event_duration", "temperature", "status"]
    assert_outcomes(
        spark, codec.decode, columns, [(payload, [None] * 4) for payload in payloads]
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    cases = [
        (body(0, temperature=25), (25.0, 10.0, "ok")),
        (body(0, temperature="25.5"), (None, 10.0, "ok")),
        (body(0, temperature=[25]), (None, 10.0, "ok")),
        (body(0, temperature=True), (None, 10.0, "ok")),
        (body(0, temperature="NaN"), (math.nan, 10.0, "ok")),
        (body(0, temperature="-Infinity"), (-math.inf, 10.0, "ok")),
        (body(0, temperature="+INF"), (None, 10.0, "ok")),
        (body(0, temperature=1e60), (math.inf, 10.0, "ok")),
        (body(0, temperature=-1e60).replace(b"e+60", b"e400"), (-math.inf, 10.0, "ok")),
        (body(0, status={"code": [1, "a"]}), (25.0, 10.0, '{"code":[1,"a"]}')),
        (body(0, temperature=None, Temperature=3), (None, 10.0, "ok")),
        (body(0, status="?").replace(b"?", b"\xff"), (25.0, 10.0, "�")),
    ]
    assert_outcomes(
        spark, codec.decode, ["temperature", "event_duration", "status"], cases
    )


def test_duplicate_json_key_uses_last_value(spark):
    def make_duplicate_key_payload(first, last) -> bytes:
        return (
            body(0, temperature=first)[:-1]
            + f', "temperature": {json.dumps(last)}}}'.encode()
        )

    cases = [
        (make_duplicate_key_payload(1, 2), [2.0]),
        (make_duplicate_key_payload("x", 2), [2.0]),
        (make_duplicate_key_payload(1, "2"), [None]),
        (make_duplicate_key_payload(1, None), [None]),
    ]
    assert_outcomes(spark, codec.decode, ["temperature"], cases)


def test_epochs_keep_second_precision_and_decode_to_null_when_invalid(spark):
    cases = [
        (1760000063.75, datetime(2025, 10, 9, 8, 54, 23)),
        (1760000065, datetime(2025, 10, 9, 8, 54, 25)),
        (-1.5, datetime(1969, 12, 31, 23, 59, 59)),
        (253402300799, datetime(9999, 12, 31, 23, 59, 59)),
        # Both are 01:45 in the session time zone because daylight saving time ends between them.
        (1775313900, datetime(2026, 4, 4, 14, 45)),
        (1775315700, datetime(2026, 4, 4, 15, 15)),
        *[
            (epoch, None)
            for epoch in (
                253402300800,
                1e13,
                1e30,
                "NaN",
                "Infinity",
                "2025-10-09T00:00:00Z",
                None,
            )
        ],
    ]
    assert_outcomes(
        spark,
        codec.decode,
        ["event_time"],
        [(body(0, timestamp=epoch), [time]) for epoch, time in cases],
    )


def test_message_keys_decode_to_device_ids_without_normalization(spark):
    cases = [
        (b"007", "007"),
        (b" Pump ", " Pump "),
        ("fühler".encode(), "fühler"),
        (b"", None),
        (None, None),
    ]
    messages_df = make_table_df(
        spark, "device_messages", [(0, 0, START, key, body(0)) for key, _ in cases]
    )
    assert_same_rows(codec.decode(messages_df).select("msg_key", "device_id"), cases)


def test_each_message_is_accepted_or_rejected_with_first_matching_reason(spark):
    cases = [
        (None, "empty_body"),
        (b"", "empty_body"),
        (b"{", "malformed"),
        (b"{}", "no_temperature"),
        (body(0, temperature=None, status="error"), "no_temperature"),
        (body(0, duration="10"), "no_duration"),
        (body(0, status=None), "no_status"),
        (body(0, status="error"), "error_status"),
        *[
            (body(0, status=status), None)
            for status in ("ok", "ERROR", "error ", "", "bogus")
        ],
        (body(0, timestamp=None, temperature="NaN"), None),
    ]
    assert_outcomes(
        spark,
        codec.rejected,
        ["reason"],
        [(payload, reason and [reason]) for payload, reason in cases],
    )
    assert_outcomes(
        spark,
        codec.accepted,
        [],
        [(payload, None if reason else []) for payload, reason in cases],
    )


def test_repairs_only_known_firmware_errors(spark):
    cases = [
        (body(0, timestamp="2026-03-16T01:00:05.9+01:00"), (at(5), 25.0, True, False)),
        (
            body(0, timestamp=START.timestamp() * 1000 + 5999),
            (at(5), 25.0, True, False),
        ),
        (body(5, temperature="-2.5"), (at(5), -2.5, False, True)),
        (body(5), None),
        (body(5, temperature="2,5"), None),
        (body(5, temperature="2.5", status="error"), None),
        (body(0, timestamp="2026-02-30T00:00:00Z"), None),
        (body(0, timestamp="2026-03-16T00:00:05"), None),
    ]
    assert_outcomes(
        spark,
        codec.recovered,
        ["event_time", "temperature", "time_repaired", "values_repaired"],
        cases,
    )


def test_published_messages_are_standard_json_and_round_trip(spark, data_dir):
    def reject_constant(constant: str):
        raise AssertionError(f"{constant} is not standard JSON")

    published_rows = collect_rows(publish_event_messages(spark, data_dir))
    for _, value, *_ in published_rows:
        fields = json.loads(value, parse_constant=reject_constant)
        assert list(fields) == ["timestamp", "temperature", "event_duration", "status"]
    source_sql = """SELECT device_id, to_timestamp(trunc(epoch(event_time))), event_duration, temperature, status
                FROM device_readings"""
    assert_same_rows(
        [(key, *event) for key, _, *event in published_rows],
        fetch_sql_rows(data_dir, source_sql),
    )
