"""SimHash near-duplicate detection, using a grid index over the popcounts of fingerprint segments.

Each fingerprint is split into segments whose popcounts form the coordinates of a point. Flipping one bit changes one
coordinate by one, so the Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance.
Each point is replicated to all cells within half the distance threshold, so every matching pair shares a cell.
"""

import math
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.batches import (
    Batches,
    lengths_to_parent_indices,
    concat_ranges,
    mix64,
    slice_batches,
)
from fleetgauge.llm.buckets import Entries, find_candidate_buckets
from fleetgauge.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_forest,
)
from fleetgauge.llm.frames import (
    DOCUMENT_KEY_SCHEMA,
    earliest,
    select_one_row_per_key,
    select_keyed_texts,
    with_group_aggregates,
)
from fleetgauge.operators.joins import join_summaries
from fleetgauge.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
CELL_CAPACITY = 512
HASH_SEED = 42

# Coarsest grid first. With one bit per segment, the point equals the fingerprint, which bounds the cell size.
_SEGMENT_BITS = (4, 2, 1)
_ENTRIES_PER_BATCH = 1 << 19


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash of a text: the bitwise strict majority of its word shingles' XXH64 hashes.

    The text is lowercased (ASCII only) and split on ASCII whitespace. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words returns zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return each row's doc_id, fingerprint and component_id (the minimum doc_id in its connected component).

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null, empty and blank texts have
    fingerprint zero and are matched normally. Long texts are not truncated, and duplicate rows are preserved. Rows
    with a null id are also matched; component_id is null only if every id in the group is null. Empty input returns
    no rows.
    """
    grouped = _assign_representatives(docs, shingle_words, max_distance, cell_capacity)
    return grouped.select(
        "doc.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per ``find_near_duplicate_groups`` group: the one with the lowest id."""
    grouped = _assign_representatives(docs, shingle_words, max_distance, CELL_CAPACITY)
    return select_one_row_per_key(
        docs, grouped.select(F.col("keeper").alias("doc")).distinct()
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_capacity: int = CELL_CAPACITY,
) -> DataFrame:
    """Return edges (a, b) between distinct fingerprints that yield the same components as an all-pairs comparison.

    Fingerprints in each cell are compared by Hamming distance. Members of cells larger than ``cell_capacity`` are
    rebucketed on a grid with shorter segments, where every matching pair still shares a cell. The capacity therefore
    bounds the work per task without affecting the result. On the first grid, each point is replicated to about 33
    cells at distance 2, and 545 at distance 4.
    """
    radius = math.ceil(max_distance / 2)
    edge_dfs = [
        fingerprints.sparkSession.range(0).select(
            F.col("id").alias("a"), F.col("id").alias("b")
        )
    ]
    for segment_bits in _SEGMENT_BITS:
        if not (num_fingerprints := fingerprints.count()):
            break
        neighbor_offsets = _get_neighbor_offsets(radius, 64 // segment_bits)
        compute_entries = partial(
            _compute_cell_entries, segment_bits=segment_bits, moves=neighbor_offsets
        )
        entries = find_candidate_buckets(
            fingerprints.select("fingerprint"),
            compute_entries,
            num_fingerprints * len(neighbor_offsets),
        )
        entries_with_counts = with_group_aggregates(entries, "bucket", "member")
        is_oversized = (F.col("num_rows") > cell_capacity) & F.lit(segment_bits > 1)
        cells = (
            entries_with_counts.filter(~is_oversized)
            .groupBy("bucket")
            .agg(F.collect_list("member").alias("members"))
        )
        cells = cells.select(
            "members",
            (F.size("members").cast("bigint") * F.size("members")).alias("work"),
        )
        edge_dfs.append(
            cells.mapInArrow(
                partial(_verify_candidates, max_distance=max_distance), EDGE_SCHEMA
            )
        )
        fingerprints = stage(
            entries_with_counts.filter(is_oversized)
            .select(F.col("member").alias("fingerprint"))
            .distinct()
        )
    return reduce(DataFrame.union, edge_dfs).distinct()


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, cell_capacity: int
) -> DataFrame:
    compute_fingerprints = partial(_compute_fingerprints, shingle_words=shingle_words)
    doc_fingerprints = stage(
        select_keyed_texts(docs).mapInArrow(
            compute_fingerprints, f"{DOCUMENT_KEY_SCHEMA}, fingerprint bigint"
        )
    )
    distinct_fingerprints = stage(
        doc_fingerprints.groupBy("fingerprint").agg(
            earliest()["doc"].alias("doc"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance, cell_capacity)
    )
    labelled = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = stage(
        labelled.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    representatives = with_group_aggregates(
        labelled, "component", "fingerprint", earliest()["doc"].alias("keeper")
    )
    return join_summaries(
        doc_fingerprints,
        stage(representatives.select("fingerprint", "keeper", "copies")),
        ["fingerprint"],
        "copies",
    )


def _compute_fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["text"]
        ]
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _get_neighbor_offsets(radius: int, dimensions: int) -> np.ndarray:
    """Return all grid offsets within Manhattan distance ``radius`` of the origin."""
    offsets = np.zeros((1, dimensions), np.int8)
    unit_steps = np.concatenate(
        [offsets, np.eye(dimensions, dtype=np.int8), -np.eye(dimensions, dtype=np.int8)]
    )
    for _ in range(radius):
        offsets = np.unique(
            (offsets[:, None] + unit_steps).reshape(-1, dimensions), axis=0
        )
    return offsets


def _compute_cell_entries(
    batches: Batches, segment_bits: int, moves: np.ndarray
) -> Entries:
    # A segment's popcount fits in segment_bits bits, so a cell's coordinates can be packed into 64 bits.
    place_values = np.left_shift(1, np.arange(0, 64, segment_bits))
    chunk_size = math.ceil(_ENTRIES_PER_BATCH / len(moves))
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            fingerprints = batch["fingerprint"].slice(start, chunk_size).to_numpy()
            bits = np.unpackbits(fingerprints.view(np.uint8)).reshape(
                len(fingerprints), -1, segment_bits
            )
            points = bits.sum(axis=2, dtype=np.int8)
            neighbors = points[:, None] + moves
            point_indices, offset_indices = np.nonzero(
                ((neighbors >= 0) & (neighbors <= segment_bits)).all(axis=2)
            )
            yield mix64(
                (points @ place_values)[point_indices]
                + (moves @ place_values)[offset_indices]
            ), fingerprints[point_indices]


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    for batch in slice_batches(batches, "work", _ENTRIES_PER_BATCH):
        fingerprints = batch["members"].flatten().to_numpy()
        cell_sizes = batch["members"].value_lengths().to_numpy()
        indices_in_cell = concat_ranges(0, cell_sizes)
        a = fingerprints[lengths_to_parent_indices(indices_in_cell)]
        b = fingerprints[
            concat_ranges(
                np.arange(len(fingerprints)) - indices_in_cell, indices_in_cell
            )
        ]
        is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
        yield build_spanning_forest(a[is_match], b[is_match])
