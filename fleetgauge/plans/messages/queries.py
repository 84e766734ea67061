"""Queries on the topic's message payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.topic import publish_archive, recover_damaged, recovered_table
from fleetgauge.operators import codec, contracts, topic_health
from fleetgauge.plans.dataset import Dataset, ReplayRunner
from fleetgauge.schemas import EVENT_COLUMNS, POSITION_COLUMNS
from fleetgauge.sources.topic import FolderTopic
from fleetgauge.streaming.landing import VIOLATION_SCHEMA, start_contract_gate
from fleetgauge.workspace import new_scratch_path


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed event columns, including error events and malformed messages."""
    return codec.decode(Dataset(spark, data_dir).messages()).select(
        *POSITION_COLUMNS, *EVENT_COLUMNS
    )


def accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that pass the landing filter, as a dry run that writes nothing."""
    return codec.accepted(Dataset(spark, data_dir).messages()).select(
        *POSITION_COLUMNS, *EVENT_COLUMNS
    )


def filter_loss_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages dropped by each landing filter, per device and day."""
    return topic_health.count_filtered_messages(Dataset(spark, data_dir).messages())


def publish_event_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive as keyed JSON messages and return them with their decoded fields."""
    topic = FolderTopic(new_scratch_path(spark, "published"))
    publish_archive(spark, Dataset(spark, data_dir).archive, topic)
    string_columns = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    return codec.decode(topic.read(spark)).select(*string_columns, *EVENT_COLUMNS[1:])


def damaged_message_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from malformed messages with ISO dates, millisecond timestamps or quoted numbers."""
    output = new_scratch_path(spark, "recovered")
    recover_damaged(spark, Dataset(spark, data_dir).topic, output)
    return recovered_table(output).read(spark)


def contract_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each field rule in every contract version."""
    dataset = Dataset(spark, data_dir)
    return contracts.count_violations(
        dataset.messages(), contracts.load_rules(dataset.contract())
    )


def contract_gate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed messages against the active contract and return every rule violation."""
    replay = ReplayRunner(spark, data_dir)
    contract_path = replay.data.path("event_contract")
    violations_path = replay.folder("violations")
    replay.run(
        start_contract_gate,
        contract=contract_path,
        violations=violations_path,
        allow_undeclared=True,
    )
    return spark.read.schema(VIOLATION_SCHEMA).parquet(violations_path)


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: observed fields and value types, when each was first seen, and whether it is declared."""
    dataset = Dataset(spark, data_dir)
    return contracts.detect_field_drift(
        dataset.messages(),
        contracts.load_rules(dataset.contract(), contracts.ACTIVE_CONTRACT_VERSION),
    )
