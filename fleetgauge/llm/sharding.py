"""Stable shard assignment by weighted rendezvous hashing, using only built-in Spark functions."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import with_exclusive_prefix_sum

_HASH_BITS = 52


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for a key. Each shard receives keys in proportion to its weight.

    The key and each shard index are hashed to u in (0, 1), and the shard with the lowest ``-ln(u) / weight`` is chosen.
    Scores are independent of the other shards, so adding a shard only moves keys to that shard, and setting a shard's
    weight to zero only moves its own keys. Null keys are hashed like any other.
    """
    if (
        not weights
        or not all(0 <= weight < math.inf for weight in weights)
        or not any(weights)
    ):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive"
        )

    def score_shard(shard: int, weight: float) -> Column:
        hash_value = F.shiftrightunsigned(
            F.xxhash64(key, F.lit(shard)), 64 - _HASH_BITS
        )
        return (
            -F.ln((hash_value + 0.5) / float(1 << _HASH_BITS)) / weight
            if weight
            else F.lit(math.inf)
        )

    scores = F.array(
        *[score_shard(shard, weight) for shard, weight in enumerate(weights)]
    )
    return (F.array_position(scores, F.array_min(scores)) - 1).cast("int")


def assign_shards(
    df: DataFrame,
    weights: Sequence[float],
    key: str = "doc_id",
    identity: Sequence[str] = (),
) -> DataFrame:
    """Add or replace the columns shard and slot, where slot is a contiguous zero-based index within the shard.

    Slots are ordered by a hash of the key and the ``identity`` columns, so each shard is a deterministic shuffle of its
    rows. A shard of n rows is sorted in about sqrt(n) blocks, never as a whole. If many rows share a key, such as a
    source, ``identity`` should distinguish them so that they spread across all blocks.

    Rows with equal or null keys share a shard, and ties get consecutive slots in arbitrary order. Text and other
    columns are passed through unchanged. Empty input returns no rows.
    """
    shard = rendezvous_shard(F.col(key), weights).alias("shard")
    sort_hash = F.xxhash64(key, *identity).alias("rank")
    keyed = df.select(
        shard, sort_hash, F.col(key).alias("key"), F.struct("*").alias("record")
    )
    block_bits = max((df.count() // len(weights)).bit_length() // 2, 1)
    keyed = keyed.withColumn("block", F.shiftright("rank", 64 - block_bits))
    with_slots = with_exclusive_prefix_sum(
        keyed, "slot", F.lit(1), "shard", "block", ["rank", "key"]
    )
    passthrough_columns = [
        F.col("record")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return with_slots.select(*passthrough_columns, "shard", "slot")


def find_shard_moves(
    df: DataFrame,
    weights: Sequence[float],
    new_weights: Sequence[float],
    key: str = "doc_id",
) -> DataFrame:
    """Return the key, from_shard and to_shard of each row that must move when the weights change."""
    old_shard = rendezvous_shard(F.col(key), weights)
    new_shard = rendezvous_shard(F.col(key), new_weights)
    return df.select(
        key, old_shard.alias("from_shard"), new_shard.alias("to_shard")
    ).filter("from_shard != to_shard")
