"""Helpers for partitioning tables by arbitrary device IDs.

An ID that is not a valid directory name would permanently block a stream: one that is too long, contains a NUL
or, on a host without a UTF-8 locale, is not ASCII. Such devices are partitioned by a surrogate ID, and the
original ID is stored in a separate column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources.storage import NULL_PARTITION

ORIGINAL_ID_COLUMN = "unfiled_device_id"

# File systems allow 255 bytes per name, of which "device_id=" takes ten.
_MAX_NAME_BYTES = 245


def with_path_safe_id(df: DataFrame) -> DataFrame:
    """Replace device IDs that are not path-safe with surrogates, keeping the originals in ``ORIGINAL_ID_COLUMN``."""
    device_id = F.col("device_id")
    original_id = F.col(ORIGINAL_ID_COLUMN)
    annotated_df = df.withColumn(
        ORIGINAL_ID_COLUMN, F.when(~_is_path_safe(device_id), device_id)
    )
    return annotated_df.withColumn(
        "device_id",
        F.when(original_id.isNull(), device_id).otherwise(_surrogate_id(original_id)),
    )


def with_original_id(stored_df: DataFrame) -> DataFrame:
    """Restore the device IDs replaced by ``with_path_safe_id``."""
    return stored_df.withColumn(
        "device_id", F.coalesce(ORIGINAL_ID_COLUMN, "device_id")
    ).drop(ORIGINAL_ID_COLUMN)


def filter_by_devices(stored_df: DataFrame, devices: Sequence[str]) -> DataFrame:
    """Return the rows for ``devices`` with their original IDs. Other devices' partitions are pruned."""
    partition_values = [*devices, *[_surrogate_id(F.lit(device)) for device in devices]]
    return with_original_id(
        stored_df.filter(F.col("device_id").isin(partition_values))
    ).filter(F.col("device_id").isin(*devices))


def _surrogate_id(device_id: Column) -> Column:
    return F.concat(F.lit("unfiled-"), F.hex(F.xxhash64(device_id)))


def _is_path_safe(device_id: Column) -> Column:
    byte_length = F.octet_length(device_id)
    escaped_length = byte_length + 2 * F.regexp_count(
        device_id, F.lit(r"[\p{Punct}\p{Cntrl}&&[^_.-]]")
    )
    is_within_limit = (3 * byte_length <= _MAX_NAME_BYTES) | (
        escaped_length <= _MAX_NAME_BYTES
    )
    is_portable = (F.length(device_id) == byte_length) & ~device_id.contains("\0")
    return is_within_limit & is_portable & (device_id != NULL_PARTITION)
