"""In-place compaction and retention for an archive that a stream is still writing to.

A maintenance run only adds files and commits by publishing its manifest, so readers always see each event exactly
once and an interrupted run has no visible effect. Do not run maintenance concurrently on the same archive.
"""

import uuid
from datetime import UTC, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.archive_care import (
    HOURLY_SUMMARY,
    hourly_summary,
    require_whole_hour,
)
from fleetgauge.operators.trimming import with_date
from fleetgauge.sources import storage
from fleetgauge.sources.archive import (
    MAINTENANCE_DIR,
    Manifest,
    read_compacted_rows,
    get_file_names,
    landed_rows,
    read_archive,
    filter_uncompacted,
)
from fleetgauge.sources.device_folders import with_original_id


def found_archive(spark: SparkSession, readings: str, archive: str) -> None:
    """Initialize a new archive with a copy of existing readings, so that a stream can append further events to it."""
    storage.require_disjoint_paths(spark, readings, archive)
    storage.require_empty(spark, archive)
    if Manifest.of(spark, archive).generation:
        raise FileExistsError(f"{archive} is an archive already")
    partitions = _compact(
        read_archive(spark, readings, keep_position=True), archive, _new_generation(1)
    )
    Manifest(generation=1, readings=partitions).publish(spark, archive)


def keep_up(spark: SparkSession, archive: str, cutoff: datetime) -> None:
    """Roll up a live archive's readings before an hour-aligned ``cutoff`` into hourly summaries and compact the rest.

    Readings with a null event time never expire, and duplicates are kept. Only newly landed files and compacted date
    partitions that start before the cutoff are read, so the cost does not grow with the retained data. Fully expired
    partitions are read only to build summaries. Afterwards, ``find_obsolete_paths`` lists the files that can be deleted.
    """
    require_whole_hour(cutoff)
    current_manifest = Manifest.of(spark, archive)
    if not current_manifest.generation and not storage.is_streaming_output(
        spark, archive
    ):
        raise ValueError(
            f"No stream lands in {archive}; found a live archive from it first"
        )
    last_affected_date = f"{(cutoff - timedelta(seconds=1)).astimezone(UTC).date()}"
    affected_partitions = [
        folder
        for folder in current_manifest.readings
        if folder.rpartition("=")[2] <= last_affected_date
    ]
    partially_expired_partitions = [
        folder for folder in affected_partitions if not _has_expired(folder, cutoff)
    ]
    landed_df = landed_rows(spark, archive)
    uncompacted_df = filter_uncompacted(landed_df, current_manifest)
    is_expired = (F.col("event_time") < F.lit(cutoff)).eqNullSafe(True)

    def union_with_uncompacted(folders: list[str]) -> DataFrame:
        return with_original_id(
            uncompacted_df.unionByName(read_compacted_rows(spark, archive, folders))
        )

    generation_dir = _new_generation(current_manifest.generation + 1)
    summaries_dir = f"{generation_dir}/summaries"
    hourly_summary(
        union_with_uncompacted(affected_partitions).filter(is_expired)
    ).write.parquet(storage.join_path(archive, summaries_dir))
    retained_partitions = _compact(
        union_with_uncompacted(partially_expired_partitions).filter(~is_expired),
        archive,
        generation_dir,
    )
    new_manifest = Manifest(
        generation=current_manifest.generation + 1,
        readings=[
            *sorted(set(current_manifest.readings) - set(affected_partitions)),
            *retained_partitions,
        ],
        summaries=[*current_manifest.summaries, summaries_dir],
        folded_files=get_file_names(landed_df),
        expired_before=max(current_manifest.expired_before, int(cutoff.timestamp())),
    )
    new_manifest.publish(spark, archive)


def read_summaries(spark: SparkSession, archive: str) -> DataFrame:
    """Read the hourly summaries of expired readings. An hour expired across several runs has separate rows per run."""
    summary_paths = [
        storage.join_path(archive, folder)
        for folder in Manifest.of(spark, archive).summaries
    ]
    return spark.read.schema(HOURLY_SUMMARY).parquet(*summary_paths)


def find_obsolete_paths(spark: SparkSession, archive: str) -> list[str]:
    """Return the archive files and directories that new readers no longer need. Some may already have been deleted.

    Deletion is left to the archive's owner, since only they know when all readers of older snapshots have finished.
    """
    manifest = Manifest.of(spark, archive)
    compacted_source_files = set(manifest.folded_files)
    referenced_folders = {*manifest.readings, *manifest.summaries}
    landed_files = storage.input_files(landed_rows(spark, archive))
    obsolete_paths = [
        unquote(path)
        for path in landed_files
        if path.rpartition("/")[2] in compacted_source_files
    ]
    for name in storage.list_visible_names(
        spark, storage.join_path(archive, MAINTENANCE_DIR)
    ):
        if int(name.partition("-")[0]) <= manifest.generation:
            folders = [
                f"{MAINTENANCE_DIR}/{name}/{subdir}"
                for subdir in storage.list_visible_names(
                    spark, f"{archive}/{MAINTENANCE_DIR}/{name}"
                )
            ]
            obsolete_paths += [
                storage.join_path(storage.qualify_path(spark, archive), folder)
                for folder in set(folders) - referenced_folders
            ]
    return sorted(obsolete_paths)


def list_obsolete(spark: SparkSession, archive: str) -> None:
    """Print the paths superseded by maintenance. Deleting them frees space without affecting query results."""
    for path in find_obsolete_paths(spark, archive):
        print(path)


def _new_generation(number: int) -> str:
    """Return a unique generation directory path for each attempt, so that nothing is ever overwritten."""
    return f"{MAINTENANCE_DIR}/{number}-{uuid.uuid4().hex}"


def _has_expired(folder: str, cutoff: datetime) -> bool:
    """Return whether a compacted date partition is entirely before ``cutoff``. Years after 9999 start with a plus sign."""
    partition_date = folder.rpartition("=")[2]
    return (
        partition_date < f"{cutoff.astimezone(UTC).date()}"
        and not partition_date.startswith("+")
    )


def _compact(readings: DataFrame, archive: str, generation_dir: str) -> list[str]:
    """Write readings as a few large files per date partition and return the partition paths relative to the archive."""
    output_path = storage.join_path(archive, generation_dir)
    partitioned_df = (
        with_date(readings)
        .hint("rebalance", "date")
        .sortWithinPartitions("date", "device_id", "event_time")
    )
    partitioned_df.write.mode("append").partitionBy("date").parquet(output_path)
    return [
        f"{generation_dir}/{name}"
        for name in sorted(
            storage.list_visible_names(readings.sparkSession, output_path)
        )
        if "=" in name
    ]
