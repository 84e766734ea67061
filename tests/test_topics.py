"""Test topic address parsing and Kafka connector options. No broker is used; host names are placeholders."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from fleetgauge.operators.codec import encode
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.topic import LATEST, FolderTopic, KafkaTopic, parse_topic
from fleetgauge.streaming.landing import start_raw_landing
from tests.building import START, body, make_table_df, make_df, make_reading
from tests.comparing import assert_same_rows

EVENTS = [make_reading("pump", 1), make_reading(None, None, status="warning")]
KAFKA_OPTIONS = {"kafka.bootstrap.servers": "broker.example:9092", "kafka.acks": "all"}
TOPIC = KafkaTopic(
    "broker.example:9092", "telemetry", {"kafka.acks": "all"}, num_partitions=3
)


@pytest.fixture
def kafka_options(rig, monkeypatch) -> dict[str, str]:
    """Stub the connector with a one-record Parquet directory in Kafka's schema and return the captured options."""
    stub_path = str(rig.root / "kafka")
    captured_options = {}
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    make_df(rig.spark, schema, [(b"pump", body(1), 2, 2**40, START)]).write.parquet(
        stub_path
    )
    rig.spark.conf.set("spark.sql.streaming.schemaInference", "true")
    rig.topic = TOPIC

    def make_format_stub(original_format):
        def format_stub(builder, source: str):
            if source != "kafka":
                return original_format(builder, source)
            builder.options = (
                lambda **options: captured_options.update(options) or builder
            )
            return original_format(builder, "parquet").option("path", stub_path)

        return format_stub

    for builder_class in (DataFrameReader, DataFrameWriter, DataStreamReader):
        monkeypatch.setattr(
            builder_class, "format", make_format_stub(builder_class.format)
        )
    return captured_options


def test_kafka_records_are_read_as_messages(spark, kafka_options):
    assert_same_rows(TOPIC.read(spark), [(2, 2**40, START, b"pump", body(1))])
    assert kafka_options == KAFKA_OPTIONS | {
        "subscribe": "telemetry",
        "startingOffsets": "earliest",
    }


def test_kafka_stream_is_ingested_into_archive(spark, rig, kafka_options):
    rig.run(start_raw_landing, start=LATEST)
    assert_same_rows(read_archive(spark, rig.output), [make_reading("pump", 1)])
    assert kafka_options == KAFKA_OPTIONS | {
        "subscribe": "telemetry",
        "startingOffsets": "latest",
    }


def test_starting_offsets_include_every_kafka_partition(spark, rig, kafka_options):
    TOPIC.stream(
        rig.spark,
        rig.checkpoint,
        make_df(spark, "partition_id bigint, start_offset bigint", [(1, 7)]),
    )
    assert json.loads(kafka_options["startingOffsets"]) == {
        "telemetry": {"0": -2, "1": 7, "2": -2}
    }


def test_kafka_end_offsets_and_batch_ranges_come_from_query_progress(
    rig, kafka_options, monkeypatch
):
    source = {
        "startOffset": {"telemetry": {"0": 5}},
        "endOffset": {"telemetry": {"0": 9, "1": 2**40}},
    }
    monkeypatch.setattr(
        StreamingQuery,
        "lastProgress",
        SimpleNamespace(json=json.dumps({"sources": [source]})),
    )
    assert_same_rows(TOPIC.end_offsets(rig.spark), [(0, 9), (1, 2**40)])
    assert kafka_options["startingOffsets"] == "latest"
    TOPIC.read_batch(rig.spark, rig.checkpoint, source)
    assert json.loads(kafka_options["startingOffsets"]) == {
        "telemetry": {"0": 5, "1": -2}
    }
    assert json.loads(kafka_options["endingOffsets"]) == source["endOffset"]


def test_events_are_published_to_kafka_as_binary_keys_and_values(
    spark, rig, kafka_options
):
    TOPIC.publish(encode(make_table_df(spark, "device_readings", EVENTS)))
    published_df = spark.read.schema("key binary, value binary").parquet(
        str(rig.root / "kafka")
    )
    assert_same_rows(
        published_df.filter("value IS NOT NULL").select("key"),
        [(b"pump",), (b"pump",), (None,)],
    )
    assert kafka_options == KAFKA_OPTIONS | {"topic": "telemetry"}


def test_folder_topic_never_reuses_partition_offsets(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for _ in range(2):
        topic.publish(encode(make_table_df(spark, "device_readings", EVENTS)))
    assert (
        topic.read(spark).select("partition_id", "msg_offset").distinct().count() == 4
    )


@pytest.mark.parametrize(
    ("address", "expected"),
    [
        ("kafka://a:1,b:2/telemetry", KafkaTopic("a:1,b:2", "telemetry")),
        (
            "kafka://a:1/t?kafka.retries=5&num_partitions=4",
            KafkaTopic("a:1", "t", {"kafka.retries": "5"}, 4),
        ),
        (
            "s3a://example/t?maxBytesPerTrigger=9",
            FolderTopic("s3a://example/t", {"maxBytesPerTrigger": "9"}),
        ),
    ],
)
def test_parses_topic_addresses(address, expected):
    assert parse_topic(address) == expected


def test_invalid_address_or_start_position_fails_fast(spark, rig):
    with pytest.raises(ValueError, match="kafka://host:port/name"):
        parse_topic("kafka://broker.example:9092")
    with pytest.raises(ValueError, match="start position"):
        rig.run(start_raw_landing, start="newest")
