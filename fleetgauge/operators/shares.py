"""Repartition data into shards, scaling the number of tasks with the row count.

An aggregation keeps one entry for each group in its task. When nearly every row has a unique key, map-side aggregation
gains little and holds a whole input split in memory, at many times its compressed size. Sharding such rows first makes
per-task memory independent of both the split size and the session's number of shuffle partitions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD = "_share"
ROWS_PER_SHARE = 500_000
MAX_ROWS_PER_SHARD = 4_000_000

# Up to this many partitions, Spark by default writes rows directly to shuffle files instead of buffering them.
MAX_UNBUFFERED_SHARDS = 200


def compute_num_shards(num_rows: int) -> int:
    """Return the shard count for ``num_rows``, growing shards up to their maximum size to avoid a buffered shuffle."""
    return max(
        min(math.ceil(num_rows / ROWS_PER_SHARE), MAX_UNBUFFERED_SHARDS),
        math.ceil(num_rows / MAX_ROWS_PER_SHARD),
    )


def repartition_into_shards(
    df: DataFrame, identity: Sequence[str], num_rows: int
) -> DataFrame:
    """Hash-partition about ``num_rows`` rows into one shard per task. Rows with equal ``identity`` get the same ``SHARD``.

    An aggregation that includes ``SHARD`` in its grouping keys then runs without another shuffle.
    """
    num_shards = max(
        compute_num_shards(num_rows), df.sparkSession.sparkContext.defaultParallelism
    )
    shard_id = F.pmod(F.xxhash64(*identity), F.lit(num_shards)).cast("int")
    return df.withColumn(SHARD, shard_id).repartitionById(num_shards, SHARD)
