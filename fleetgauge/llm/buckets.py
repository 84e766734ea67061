"""Find the few hash buckets with multiple members when buckets greatly outnumber members."""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetgauge.llm.batches import Batches, to_binary_array, lengths_to_offsets, mix64
from fleetgauge.llm.frames import group_by_partition_id
from fleetgauge.workspace import settings_applied, stage

ENTRIES_PER_SHARD = 1_000_000

# A bucket is hot if it has more than this many entries in a single batch or shard buffer.
_HOT_BUCKET_THRESHOLD = 32
# An entry's shard depends on its batch, so Spark must rerun the shuffle if a retried task sees different batches.
_SHUFFLE_RETRY_CONF = {
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true"
}

Entries = Iterator[tuple[np.ndarray, np.ndarray]]


def find_candidate_buckets(
    df: DataFrame,
    entries_of: Callable[[Batches], Entries],
    num_entries: int,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return a staged DataFrame of distinct (bucket, member) entries for buckets with multiple distinct members.

    ``entries_of`` maps batches of ``df`` to arrays of buckets (uniformly distributed 64-bit hashes) and members. Each
    pair of arrays must be free of duplicate entries. ``num_entries`` is an estimated total used to choose the shard
    count. If all of a bucket's members are in one shard, it is rekeyed by their hash, which merges identical buckets.

    Entries are shuffled as one array per shard, which is much cheaper than one row per entry. Hot buckets are known
    candidates and need no further grouping. To avoid skew, each batch partitions its hot buckets by member and sends
    only a marker to each bucket's own shard. To bound memory, a shard flushes its hot buckets when its buffer fills.
    """
    num_shards = max(
        math.ceil(num_entries / entries_per_shard),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    packed_entries = df.mapInArrow(
        partial(_partition_entries, entries_of=entries_of, num_shards=num_shards),
        "shard bigint, kind string, buckets binary, members binary",
    )

    def find_collisions(
        shard_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for buckets, members in _find_shard_collisions(
            shard_batches, 2 * entries_per_shard
        ):
            yield pa.record_batch({"bucket": buckets, "member": members})

    collisions = group_by_partition_id(
        packed_entries, "shard", num_shards
    ).applyInArrow(find_collisions, "bucket bigint, member bigint")
    with settings_applied(df.sparkSession, _SHUFFLE_RETRY_CONF):
        return stage(collisions.distinct())


def _partition_entries(
    batches: Batches, entries_of: Callable[[Batches], Entries], num_shards: int
) -> Batches:
    def pack_by_shard(
        kind: str, sorted_hashes: np.ndarray, buckets: np.ndarray, members: np.ndarray
    ) -> pa.RecordBatch:
        shards = ((sorted_hashes >> 32) + 2**31) * num_shards >> 32
        bounds = _find_run_boundaries(shards)
        columns = [
            pa.repeat(kind, len(bounds) - 1),
            to_binary_array(buckets, bounds),
            to_binary_array(members, bounds),
        ]
        return pa.record_batch(
            [shards[bounds[:-1]], *columns], ["shard", "kind", "buckets", "members"]
        )

    for buckets, members in entries_of(batches):
        order = np.argsort(buckets)
        buckets, members = buckets[order], members[order]
        hot_buckets, is_hot = _find_hot_buckets(buckets)
        yield pack_by_shard(
            "note", hot_buckets, hot_buckets, np.zeros_like(hot_buckets)
        )
        yield pack_by_shard(
            "plain",
            (regular_buckets := buckets[~is_hot]),
            regular_buckets,
            members[~is_hot],
        )
        member_order = np.flatnonzero(is_hot)[np.argsort(mix64(members[is_hot]))]
        yield pack_by_shard(
            "crowd",
            mix64(members[member_order]),
            buckets[member_order],
            members[member_order],
        )


def _find_shard_collisions(packed_batches: Batches, max_new_entries: int) -> Entries:
    def unpack_entries(batch: pa.RecordBatch, kind: str) -> tuple[np.ndarray, ...]:
        filtered = batch.filter(pc.equal(batch["kind"], kind))
        return tuple(
            np.frombuffer(b"".join(filtered[name].to_pylist()), np.int64)
            for name in ("buckets", "members")
        )

    known_hot_buckets = np.empty(0, np.int64)
    buffered = [(known_hot_buckets, known_hot_buckets)]
    for batch in packed_batches:
        yield unpack_entries(batch, "crowd")
        known_hot_buckets = np.union1d(
            known_hot_buckets, unpack_entries(batch, "note")[0]
        )
        buffered.append(unpack_entries(batch, "plain"))
        if sum(len(buckets) for buckets, _ in buffered[1:]) > max_new_entries:
            buckets, members = _sort_and_deduplicate(
                *map(np.concatenate, zip(*buffered))
            )
            hot_buckets, is_hot = _find_hot_buckets(buckets)
            yield buckets[is_hot], members[is_hot]
            buffered, known_hot_buckets = [
                (buckets[~is_hot], members[~is_hot])
            ], np.union1d(known_hot_buckets, hot_buckets)

    buckets, members = map(np.concatenate, zip(*buffered))
    sorted_buckets = np.sort(buckets)
    is_repeated = np.asarray(
        pc.is_in(
            buckets,
            pa.array(
                np.append(
                    sorted_buckets[1:][sorted_buckets[1:] == sorted_buckets[:-1]],
                    known_hot_buckets,
                )
            ),
        )
    )
    buckets, members = _sort_and_deduplicate(buckets[is_repeated], members[is_repeated])
    bounds = _find_run_boundaries(buckets)
    sizes = np.diff(bounds)
    is_incomplete = np.isin(buckets, known_hot_buckets)
    member_set_hashes = np.repeat(
        np.diff(lengths_to_offsets(mix64(~members))[bounds]) + sizes, sizes
    )
    is_candidate = is_incomplete | np.repeat(sizes > 1, sizes)
    yield np.where(is_incomplete, buckets, member_set_hashes)[is_candidate], members[
        is_candidate
    ]


def _sort_and_deduplicate(
    buckets: np.ndarray, members: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    table = pa.table({"bucket": buckets, "member": members})
    table = (
        table.group_by(table.column_names, use_threads=False)
        .aggregate([])
        .sort_by("bucket")
    )
    return table["bucket"].to_numpy(), table["member"].to_numpy()


def _find_hot_buckets(sorted_buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hot buckets and a boolean mask of the entries that belong to them."""
    bounds = _find_run_boundaries(sorted_buckets)
    is_hot = np.diff(bounds) > _HOT_BUCKET_THRESHOLD
    return sorted_buckets[bounds[:-1][is_hot]], np.repeat(is_hot, np.diff(bounds))


def _find_run_boundaries(values: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
