"""Skew-aware joins of per-group summaries back to their source rows."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from fleetgauge.functions.numbers import or_zero

MIN_ROWS_PER_SLICE = 1_000_000
MAX_HOT_GROUPS = 100_000
_BYTES_PER_FIELD = 8


def join_summaries(
    df: DataFrame,
    summaries: DataFrame,
    join_keys: Sequence[str],
    group_size_column: str = "num_rows",
    min_rows_per_slice: int = MIN_ROWS_PER_SLICE,
    identity: Sequence[str] = (),
) -> DataFrame:
    """Inner-join a batch or streaming DataFrame to ``summaries``, which has one or a few rows per join key.

    If the estimated size of the summaries fits ``spark.sql.autoBroadcastJoinThreshold``, they are broadcast
    to avoid shuffling ``df``. Otherwise a shuffle join is used, and each group too large for one task, according
    to ``group_size_column``, is salted across as many slices as needed. AQE skew join handling is not enough
    here: Spark skips it when the join is followed by an aggregation on the same keys.

    The salt is a hash of the ``identity`` columns, which distinguish rows within a group. If none are given, the
    input partition ID is used. This also spreads exact duplicates, but cannot split a group in a single partition.

    ``summaries`` is read more than once, so it should be materialized.
    """
    row_bytes = _estimate_size_bytes(F.struct(*summaries.columns), summaries.schema)
    num_bytes, num_rows = summaries.agg(
        or_zero(F.sum(row_bytes)), or_zero(F.sum(group_size_column))
    ).first()
    if num_bytes <= _get_broadcast_threshold(summaries.sparkSession):
        return df.join(F.broadcast(summaries), list(join_keys))

    rows_per_slice = max(min_rows_per_slice, math.ceil(num_rows / MAX_HOT_GROUPS))
    num_slices = F.greatest(F.ceil(F.col(group_size_column) / rows_per_slice), F.lit(1))
    # Each hot key accounts for over 1/MAX_HOT_GROUPS of all rows, which bounds the number of hot keys.
    hot_keys = (
        summaries.select(*join_keys, num_slices.alias("_slices"))
        .filter(F.col("_slices") > 1)
        .distinct()
    )
    salt = F.pmod(
        F.xxhash64(*identity) if identity else F.spark_partition_id(),
        F.coalesce("_slices", F.lit(1)),
    )
    salted = (
        df.join(F.broadcast(hot_keys), list(join_keys), "left")
        .withColumn("_slice", salt)
        .drop("_slices")
    )
    replicated_summaries = summaries.withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return salted.join(replicated_summaries.hint("merge"), [*join_keys, "_slice"]).drop(
        "_slice"
    )


def prefilter_by_keys(
    df: DataFrame, summaries: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Drop rows that ``join_summaries`` would not match. This is a no-op if the keys are too large to broadcast."""
    summary_keys = summaries.select(*join_keys)
    num_bytes = summary_keys.agg(
        or_zero(F.sum(_estimate_size_bytes(F.struct(*join_keys), summary_keys.schema)))
    ).first()[0]
    can_broadcast = num_bytes <= _get_broadcast_threshold(summaries.sparkSession)
    return (
        df.join(F.broadcast(summary_keys), list(join_keys), "left_semi")
        if can_broadcast
        else df
    )


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size in bytes of a value within a row, including nested values."""
    field_bytes = F.lit(_BYTES_PER_FIELD).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            return field_bytes + or_zero(F.octet_length(value))
        case StructType():
            return sum(
                (
                    _estimate_size_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                field_bytes,
            )
        case ArrayType(elementType=NumericType()):
            return field_bytes + field_bytes * or_zero(F.array_size(value))
        case ArrayType(elementType=element_type):
            return F.coalesce(
                F.aggregate(
                    value,
                    field_bytes,
                    lambda acc, x: acc + _estimate_size_bytes(x, element_type),
                ),
                field_bytes,
            )
        case MapType(keyType=key_type, valueType=value_type):
            return _estimate_size_bytes(
                F.map_keys(value), ArrayType(key_type)
            ) + _estimate_size_bytes(F.map_values(value), ArrayType(value_type))
    return field_bytes


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    size, unit_prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(size) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit_prefix)
