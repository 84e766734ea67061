"""Streaming jobs that ingest events into the raw archive and quarantine invalid messages."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge import schemas
from fleetgauge.functions.payload import fingerprint
from fleetgauge.operators import contracts
from fleetgauge.operators.codec import accepted, rejected
from fleetgauge.operators.consumers import get_committed_offsets
from fleetgauge.schemas import EVENT_COLUMNS, POSITION_COLUMNS, RAW_WRITER
from fleetgauge.sources.archive import (
    ARCHIVE_PARTITIONS,
    register_extra_columns,
    to_archive_layout,
)
from fleetgauge.sources.documents import read_contract
from fleetgauge.sources.storage import join_path
from fleetgauge.sources.topic import (
    LATEST,
    StartPosition,
    Topic,
    resolve_initial_position,
)
from fleetgauge.streaming.lifecycle import TRIGGER, append_to_folder, start_together
from fleetgauge.workspace import settings_applied

QUARANTINED_MESSAGE_SCHEMA = (
    f"{schemas.MESSAGE_SCHEMA}, device_id string, reason string, body_bytes bigint"
)
VIOLATION_SCHEMA = "partition_id bigint, msg_offset bigint, rule_id bigint, field_name string, violation string"

# To limit skew, writes for a hot device are split into blocks of 2**18 offsets (about 262,000 messages).
_OFFSET_BLOCK_BITS = 18

# Store state on executor disk rather than on the heap, and checkpoint only each batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_raw_landing(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    keep_position: bool = False,
) -> StreamingQuery:
    """Write every accepted event exactly once to a Parquet directory partitioned by device.

    With ``keep_position``, each row also includes its source partition and offset.
    """
    columns = (*POSITION_COLUMNS, *EVENT_COLUMNS) if keep_position else EVENT_COLUMNS
    events = accepted(topic.stream(spark, checkpoint, start)).select(*columns)
    return append_to_folder(
        to_archive_layout(events),
        RAW_WRITER,
        output,
        checkpoint,
        trigger,
        ARCHIVE_PARTITIONS,
    )


def start_evolving_landing(
    spark: SparkSession,
    topic: Topic,
    contract: str,
    output: str,
    checkpoint: str,
    version: str = contracts.ACTIVE_CONTRACT_VERSION,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    allow_undeclared: bool = False,
) -> StreamingQuery:
    """Ingest accepted events with their partition, offset, contract version and that version's extra fields.

    To evolve the schema, restart the job with another version. Existing files are not rewritten, and columns missing
    from a file are read as null. An undeclared version raises ``ValueError`` unless ``allow_undeclared`` is set.
    """
    extra_fields = contracts.get_extra_fields(
        _load_contract_rules(spark, contract, version, allow_undeclared)
    )
    events = contracts.with_extra_fields(
        accepted(topic.stream(spark, checkpoint, start)), extra_fields
    )
    events = events.withColumn("contract_version", F.lit(version))
    extra_columns = [
        "contract_version",
        *[
            contracts.get_extra_column_name(name, field_type)
            for name, field_type in extra_fields.items()
        ],
    ]
    register_extra_columns(spark, output, events.select(*extra_columns).dtypes)
    output_df = to_archive_layout(
        events.select(*POSITION_COLUMNS, *EVENT_COLUMNS, *extra_columns)
    )
    return append_to_folder(
        output_df, RAW_WRITER, output, checkpoint, trigger, ARCHIVE_PARTITIONS
    )


def start_takeover_landing(
    spark: SparkSession,
    topic: Topic,
    batch_log: str,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
) -> StreamingQuery:
    """Resume ingestion from the last committed offsets in a stopped landing job's batch log."""
    offsets = get_committed_offsets(
        spark.read.schema(schemas.CONSUMER_BATCH_SCHEMA).parquet(batch_log)
    )
    return start_raw_landing(
        spark, topic, output, checkpoint, trigger, offsets, keep_position=True
    )


def start_dedup_landing(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    horizon: str | None = None,
) -> StreamingQuery:
    """Ingest events, deduplicating by message key and body.

    RocksDB stores one 32-byte digest per event. By default this state never expires, so duplicates are detected
    however far apart they arrive. Set ``horizon`` (e.g. "7 days") to expire it with a watermark on broker time.
    """
    # 0xFF never occurs in valid UTF-8, so it is an unambiguous delimiter after the device ID.
    dedup_key = F.concat(
        F.coalesce("device_id", F.lit("")).cast("binary"), F.lit(b"\xff"), "msg_value"
    )
    offset_block = F.hash(
        "partition_id", F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    )
    events = accepted(topic.stream(spark, checkpoint, start))
    events = events.select(
        *EVENT_COLUMNS,
        "broker_time",
        fingerprint(dedup_key).alias("digest"),
        offset_block.alias("block"),
    )
    pre_deduped_df = events.mapInArrow(_deduplicate_map_side, events.schema)
    if horizon is None:
        deduped_df = pre_deduped_df.dropDuplicates(["digest"])
    else:
        deduped_df = pre_deduped_df.withWatermark(
            "broker_time", horizon
        ).dropDuplicatesWithinWatermark(["digest"])
    output_df = to_archive_layout(deduped_df.select(*EVENT_COLUMNS, "block"), "block")
    with settings_applied(spark, _ROCKSDB_STATE_CONF):
        return append_to_folder(
            output_df, "dedup_writer", output, checkpoint, trigger, ARCHIVE_PARTITIONS
        )


def start_quarantined_landing(
    spark: SparkSession,
    topic: Topic,
    output: str,
    quarantine: str,
    checkpoint: str,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
) -> list[StreamingQuery]:
    """Ingest accepted events and quarantine all other messages with their raw bytes and rejection reason."""
    start = resolve_initial_position(spark, topic, checkpoint, start)

    def start_quarantine() -> StreamingQuery:
        quarantine_checkpoint = join_path(checkpoint, "quarantine")
        rejected_df = rejected(topic.stream(spark, quarantine_checkpoint, start)).hint(
            "rebalance"
        )
        return append_to_folder(
            rejected_df, "quarantine_writer", quarantine, quarantine_checkpoint, trigger
        )

    return start_together(
        lambda: start_raw_landing(
            spark, topic, output, join_path(checkpoint, "landing"), trigger, start
        ),
        start_quarantine,
    )


def start_contract_gate(
    spark: SparkSession,
    topic: Topic,
    contract: str,
    output: str,
    violations: str,
    checkpoint: str,
    version: str = contracts.ACTIVE_CONTRACT_VERSION,
    trigger: str = TRIGGER,
    start: StartPosition = LATEST,
    allow_undeclared: bool = False,
) -> list[StreamingQuery]:
    """Validate messages against a contract version, forwarding valid ones unchanged and recording each violation.

    ``output`` can be read downstream as a ``FolderTopic``. An undeclared version would accept every message, so it
    raises ``ValueError`` unless ``allow_undeclared`` is set.
    """
    rules = _load_contract_rules(spark, contract, version, allow_undeclared)
    start = resolve_initial_position(spark, topic, checkpoint, start)

    def start_branch(query_name: str, apply_rules, output_path: str) -> StreamingQuery:
        branch_checkpoint = join_path(checkpoint, query_name)
        output_df = apply_rules(topic.stream(spark, branch_checkpoint, start), rules)
        return append_to_folder(
            output_df, query_name, output_path, branch_checkpoint, trigger
        )

    return start_together(
        lambda: start_branch("contract_passes", contracts.conforming, output),
        lambda: start_branch("contract_violations", contracts.violations, violations),
    )


def _load_contract_rules(
    spark: SparkSession, contract: str, version: str, allow_undeclared: bool
) -> list[contracts.ContractRule]:
    rules = contracts.load_rules(read_contract(spark, contract), version)
    if not rules and not allow_undeclared:
        raise ValueError(f"{contract} declares no version {version!r}")
    return rules


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by digest before the shuffle.

    Streaming deduplication has no map-side step, so a retry storm would otherwise be shuffled to a single task.
    """
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["digest"]), batch["digest"]))
