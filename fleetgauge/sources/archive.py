"""The raw archive: landed events in Parquet, partitioned by device.

Maintenance compacts landed rows into large files under the hidden ``_upkeep`` directory, then publishes a manifest
there. The archive consists of the data listed in the latest manifest, plus any landed files not marked as compacted.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.functions.times import MIN_EPOCH
from fleetgauge.schemas import EVENT_COLUMNS, MEASUREMENT_SCHEMA, POSITION_COLUMNS
from fleetgauge.sources import storage
from fleetgauge.sources.device_folders import (
    ORIGINAL_ID_COLUMN,
    filter_by_devices,
    with_path_safe_id,
    with_original_id,
)

ARCHIVE_PARTITIONS = ("device_id",)
MAINTENANCE_DIR = "_upkeep"

_MANIFESTS_DIR = f"{MAINTENANCE_DIR}/_manifests"
_EXTRA_COLUMNS_PATH = "_columns"


@dataclass(frozen=True)
class Manifest:
    """Archive state after maintenance. Paths are relative to the archive; ``expired_before`` is in epoch seconds."""

    generation: int = 0
    readings: Sequence[str] = ()
    summaries: Sequence[str] = ()
    folded_files: Sequence[str] = ()
    expired_before: int = MIN_EPOCH

    @classmethod
    def of(cls, spark: SparkSession, archive: str) -> "Manifest":
        """Load the archive's latest manifest, or return an empty one if maintenance has never run."""
        manifests_dir = storage.join_path(archive, _MANIFESTS_DIR)
        file_names = storage.list_visible_names(spark, manifests_dir)
        return (
            cls(
                **json.loads(
                    storage.read_text(
                        spark, storage.join_path(manifests_dir, max(file_names))
                    )
                )
            )
            if file_names
            else cls()
        )

    def publish(self, spark: SparkSession, archive: str) -> None:
        """Atomically publish this manifest to readers."""
        path = storage.join_path(
            archive, f"{_MANIFESTS_DIR}/{self.generation:09d}.json"
        )
        storage.write_text(spark, path, json.dumps(asdict(self)))


def read_archive(
    spark: SparkSession,
    path: str,
    devices: Sequence[str] | None = None,
    keep_position: bool = False,
    keep_further: bool = False,
) -> DataFrame:
    """Read compacted and newly landed raw events, optionally pruning to the partitions of ``devices``.

    If a stream wrote the directory, Spark uses its commit log and ignores uncommitted files.
    ``keep_position`` adds the topic partition and offset, and ``keep_further`` adds the columns from
    ``register_extra_columns``. These columns are null in rows whose landing job did not store them.
    """
    manifest = Manifest.of(spark, path)
    stored_df = landed_rows(spark, path)
    if manifest.generation:
        stored_df = filter_uncompacted(stored_df, manifest).unionByName(
            read_compacted_rows(spark, path, manifest.readings)
        )
    events_df = (
        with_original_id(stored_df)
        if devices is None
        else filter_by_devices(stored_df, devices)
    )
    extra_columns = (
        events_df.drop(*POSITION_COLUMNS, *EVENT_COLUMNS).columns
        if keep_further
        else ()
    )
    return events_df.select(
        *(POSITION_COLUMNS if keep_position else ()), *EVENT_COLUMNS, *extra_columns
    )


def stream_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read landed events as a stream, starting from the earliest file."""
    return with_original_id(
        spark.readStream.schema(_load_archive_schema(spark, path)).parquet(path)
    ).select(*EVENT_COLUMNS)


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the landed files in their storage schema. Files that land later are not included."""
    return spark.read.schema(_load_archive_schema(spark, path)).parquet(path)


def get_file_names(landed_df: DataFrame) -> list[str]:
    """Return the sorted input file names of a ``landed_rows`` DataFrame. A stream never reuses a file name."""
    return sorted(path.rpartition("/")[2] for path in storage.input_files(landed_df))


def filter_uncompacted(landed_df: DataFrame, manifest: Manifest) -> DataFrame:
    """Filter ``landed_rows`` to uncompacted files. Already compacted files are never opened and may be deleted."""
    if not manifest.folded_files:
        return landed_df
    uncompacted_files = sorted(
        set(get_file_names(landed_df)) - set(manifest.folded_files)
    )
    # Use a SQL string, since building a literal per file name would cost one JVM call each.
    return landed_df.filter(
        f"_metadata.file_name IN ({', '.join(map(repr, ['', *uncompacted_files]))})"
    )


def read_compacted_rows(
    spark: SparkSession, path: str, folders: Sequence[str]
) -> DataFrame:
    """Read the given directories from a manifest's ``readings`` in their storage schema."""
    return spark.read.schema(_load_archive_schema(spark, path)).parquet(
        *[storage.join_path(path, folder) for folder in folders]
    )


def register_extra_columns(
    spark: SparkSession, path: str, columns: Sequence[tuple[str, str]]
) -> None:
    """Record the names and types of extra columns, so that readers need not open every file to discover them."""
    for name, data_type in columns:
        storage.run_once(
            spark, storage.join_path(path, f"{_EXTRA_COLUMNS_PATH}/{data_type}.{name}")
        )


def to_archive_layout(events_df: DataFrame, *split_by: str) -> DataFrame:
    """Prepare events to be written partitioned by device.

    Rebalancing gives each device one file per batch rather than one per task, and adaptive query execution (AQE)
    splits skewed partitions. Stateful streams run without AQE, so they pass ``split_by`` columns as extra shuffle
    keys. These columns are not stored.
    """
    return (
        with_path_safe_id(events_df)
        .hint("rebalance", "device_id", *split_by)
        .drop(*split_by)
    )


def _load_archive_schema(spark: SparkSession, path: str) -> str:
    extra_columns = [
        entry.split(".", 1)
        for entry in sorted(
            storage.list_visible_names(
                spark, storage.join_path(path, _EXTRA_COLUMNS_PATH)
            )
        )
    ]
    extra_ddl = "".join(f"`{name}` {data_type}, " for data_type, name in extra_columns)
    # The partition column comes last, where Spark puts it, so the schema is the same before and after the first write.
    return f"partition_id bigint, msg_offset bigint, {MEASUREMENT_SCHEMA}, {extra_ddl}{ORIGINAL_ID_COLUMN} string, device_id string"
