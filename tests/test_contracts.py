"""Test event contract loading, validation and streaming enforcement with synthetic contracts and payloads."""

import pytest

from fleetgauge.operators import contracts
from fleetgauge.sources.documents import read_contract
from fleetgauge.sources.topic import FolderTopic
from fleetgauge.streaming.landing import VIOLATION_SCHEMA, start_contract_gate
from tests.building import START, body, make_table_df, make_messages_df
from tests.comparing import assert_same_rows

CONTRACT_YAML = """
event_schema:
  version: 1.0
  key: {name: device_id, type: string}
  fields:
    - {name: timestamp, type: datetime}
    - {name: temperature, type: float}
    - {name: status, type: enum, values: [ok, error]}
    - {name: location, type: point}
"""


@pytest.fixture
def contract(tmp_path) -> str:
    path = tmp_path / "contract.yml"
    path.write_text(CONTRACT_YAML)
    return str(path)


def test_builds_body_schema_from_contract(spark, contract):
    schema = contracts.build_body_schema(
        contracts.load_rules(read_contract(spark, contract), "1.0")
    )
    assert (
        schema.simpleString()
        == "struct<timestamp:double,temperature:float,status:string>"
    )


def test_each_message_is_counted_once_per_supported_rule(spark, contract):
    payloads = [
        body(0),
        body(0, temperature="NaN", status="OK"),
        body(0, timestamp=1e13, status=3),
        b"[",
    ]
    rules = contracts.load_rules(read_contract(spark, contract))
    assert_same_rows(
        contracts.count_violations(make_messages_df(spark, payloads), rules).drop(
            "rule_id", "contract_version"
        ),
        [
            ("device_id", 0, 0, 0, 4),
            ("timestamp", 1, 0, 1, 2),
            ("temperature", 1, 1, 0, 2),
            ("status", 1, 1, 1, 1),
        ],
    )


def test_field_names_are_matched_exactly(spark):
    field_names = ["level", "Level", "a.b", "`", "mismatch"]
    rules = [
        (rule_id, "1.0", "body", name, "float", None, None)
        for rule_id, name in enumerate(field_names)
    ]
    messages_df = make_messages_df(
        spark, [b'{"level": 1, "Level": "high", "a": {"b": 1}, "`": 2, "mismatch": 3}']
    )
    violations_df = contracts.violations(
        messages_df, contracts.load_rules(make_table_df(spark, "event_contract", rules))
    )
    assert_same_rows(
        violations_df.select("field_name", "violation"),
        [("Level", "wrong_type"), ("a.b", "missing")],
    )


def test_contract_gate_forwards_valid_messages_unchanged_and_is_idempotent(
    spark, rig, contract
):
    valid_message = (0, 0, START, b"pump", body(0, status="error", extra=1))
    rig.deliver([valid_message, (0, 1, START, b"", body(0, status="warning"))])
    violations_path = str(rig.root / "violations")
    for _ in range(2):
        rig.run(start_contract_gate, contract=contract, violations=violations_path)
    assert_same_rows(FolderTopic(rig.output).read(spark), [valid_message])
    expected = [(0, 1, 1, "device_id", "missing"), (0, 1, 4, "status", "out_of_domain")]
    assert_same_rows(
        spark.read.schema(VIOLATION_SCHEMA).parquet(violations_path), expected
    )


def test_contract_gate_rejects_undeclared_version(rig, contract):
    with pytest.raises(ValueError, match="no version '1'"):
        rig.run(
            start_contract_gate,
            contract=contract,
            violations=str(rig.root / "violations"),
            version="1",
        )
