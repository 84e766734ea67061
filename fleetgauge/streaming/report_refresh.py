"""Incremental refresh of the daily report, avoiding a full recompute from the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.trimming import (
    DEVICE_DAY,
    MIN_EVENTS,
    select_dated_readings,
    compute_trimmed_percentile,
)
from fleetgauge.schemas import EVENT_SCHEMA, EVENT_COLUMNS, PERCENTILE_REPORT_SCHEMA
from fleetgauge.sources.archive import Manifest, stream_archive
from fleetgauge.sources.partitioned_table import PartitionedTable
from fleetgauge.sources.storage import join_path, require_disjoint_paths, run_once
from fleetgauge.streaming.lifecycle import AVAILABLE_NOW, for_each_batch
from fleetgauge.workspace import materialize


def report_table(path: str) -> PartitionedTable:
    """Return the report table: one row per archived device-day, with a null percentile for excluded days."""
    return PartitionedTable.by_day(path, PERCENTILE_REPORT_SCHEMA)


def start_report_refresh(
    spark: SparkSession,
    archive: str,
    output: str,
    checkpoint: str,
    trigger: str = AVAILABLE_NOW,
    min_events: int = MIN_EVENTS,
) -> StreamingQuery:
    """Refresh the daily report by recomputing only the device-days affected by newly landed files.

    Late events update their own day, however long ago it was reported. The archive is partitioned by device, so the
    job keeps a date-partitioned copy in the checkpoint directory. A refresh reads only the new files and the copy's
    affected partitions. The job does not read compacted files, so its first run must precede any archive compaction.
    """
    require_disjoint_paths(spark, archive, output)
    table = report_table(output)
    history = PartitionedTable.by_day(
        join_path(checkpoint, "readings"), f"{EVENT_SCHEMA}, date date"
    )

    def require_uncompacted_archive() -> None:
        if Manifest.of(spark, archive).generation:
            raise ValueError(
                f"{archive} holds compacted readings, which a new refresh job would never see"
            )

    def recompute_partitions(new_readings: DataFrame, batch_id: int) -> DataFrame:
        history.append_once(new_readings, batch_id)
        affected_keys = materialize(
            new_readings.groupBy(*DEVICE_DAY).agg(F.count("*").alias("num_rows"))
        )
        readings = join_summaries(
            history.read_touched(affected_keys), affected_keys, DEVICE_DAY
        ).select(*EVENT_COLUMNS)
        updates = affected_keys.select(*DEVICE_DAY).join(
            compute_trimmed_percentile(readings, min_events), list(DEVICE_DAY), "left"
        )
        return (
            table.read_touched(affected_keys)
            .join(affected_keys, list(DEVICE_DAY), "left_anti")
            .unionByName(updates)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_path = join_path(checkpoint, "staged")
        table.rewrite_once(
            batch_df.sparkSession,
            staging_path,
            batch_id,
            lambda: recompute_partitions(batch_df, batch_id),
        )

    run_once(
        spark, join_path(checkpoint, "_archive_checked"), require_uncompacted_archive
    )
    return for_each_batch(
        select_dated_readings(stream_archive(spark, archive)),
        "report_refresh",
        checkpoint,
        trigger,
        process_batch,
    )
