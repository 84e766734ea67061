"""Sequence packing of documents into balanced training windows using Karmarkar-Karp multiway differencing."""

import heapq
import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    unpack_binary_array,
    lengths_to_parent_indices,
)
from fleetgauge.llm.frames import group_by_partition_id, text_or_empty
from fleetgauge.llm.tokens import TOKEN_DTYPE, SharedTokenizer, prepare_tokenizer_input

SEQUENCE_LENGTH = 2048
MIN_TAIL_TOKENS = 32
MAX_PADDING_RATIO = 0.03
BYTES_PER_GROUP = 8 << 20

# Per-document overhead, so that groups of tiny documents are bounded in piece count as well as in size.
_BYTES_PER_DOCUMENT = 256
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame,
    end_id: int,
    capacity: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    min_tail_tokens: int = MIN_TAIL_TOKENS,
    max_padding: float = MAX_PADDING_RATIO,
    bytes_per_group: int = BYTES_PER_GROUP,
) -> DataFrame:
    """Pack documents and return each piece's doc_id, start, length, doc_tokens, ids, sequence_id and sequence offset.

    ``ids`` are little-endian 32-bit integers. Each document is tokenized and terminated with ``end_id``. A document
    longer than a window is split into full windows, and its tail is repeatedly halved down to ``min_tail_tokens``,
    because differencing needs small pieces to balance the windows. Shorter documents are split only if padding would
    otherwise exceed the ``max_padding`` ratio plus one window. With a ratio of 1 they are never split.

    Pieces are hash-partitioned into groups of about ``bytes_per_group`` of text, each balanced in one task. Sequence
    ids are unique but not consecutive. With unique doc_ids the result is independent of input partitioning, because
    ties in length are broken by id. A null or empty text yields only ``end_id``. Rows with null ids and duplicate rows
    are packed like any other. Empty input returns no rows.
    """
    if min(capacity, min_tail_tokens) < 1:
        raise ValueError("capacity and min_tail_tokens must be positive")
    num_bytes = (
        docs.agg(F.sum(F.octet_length(text_or_empty()) + _BYTES_PER_DOCUMENT)).first()[
            0
        ]
        or 1
    )
    num_groups = math.ceil(num_bytes / bytes_per_group)
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_file)
    pieces = prepare_tokenizer_input(docs).mapInArrow(
        partial(
            _tokenize_and_split,
            tokenizer=tokenizer,
            end_id=end_id,
            capacity=capacity,
            min_tail_tokens=min_tail_tokens,
        ),
        f"{_PIECE_SCHEMA}, shares_id boolean",
    )
    salt = F.when(F.col("shares_id"), F.monotonically_increasing_id())
    group = F.pmod(F.xxhash64("doc_id", "start", salt), F.lit(num_groups))

    def pack_group(group_pieces: pa.Table) -> pa.Table:
        return _assign_sequences(group_pieces, capacity, max_padding)

    groups = group_by_partition_id(
        pieces.withColumn("group", group).drop("shares_id"), "group", num_groups
    )
    return groups.applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Assemble the output of ``pack_documents`` into one row per window.

    Each row has sequence_id, num_tokens, piece_lengths (for attention masks), and the padded ids.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    windows = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("num_tokens"), sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(
        ids,
        capacity * TOKEN_DTYPE.itemsize,
        F.lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little")),
    )
    lengths = F.col("pieces.length").alias("piece_lengths")
    return windows.select("sequence_id", "num_tokens", lengths, padded.alias("ids"))


def pack_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Group the indices of ``lengths`` into balanced windows, raising the count from its lower bound until all fit."""
    if max(lengths, default=0) > capacity:
        raise ValueError(f"A piece is longer than the capacity of {capacity}")
    min_windows = num_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition_karmarkar_karp(lengths, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return [indices for _, indices in windows]
        # The step grows with the number of windows added, so even hard-to-pack inputs need only a few dozen attempts.
        num_windows += max(
            math.ceil(overflow / capacity), (num_windows - min_windows) // 4
        )


def partition_karmarkar_karp(
    lengths: list[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition ``lengths`` with Karmarkar-Karp and return the load and indices of each non-empty window.

    Each piece starts as its own partial partition. The two partitions with the largest imbalance are merged, pairing
    the heaviest window of one with the lightest of the other, until one remains. A partition is a heap of only its
    non-empty windows, so merge cost scales with the smaller side rather than with ``num_windows``.
    """
    partitions = [
        (-length, index, length, [(length, [index])])
        for index, length in enumerate(lengths)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        for i in range(
            num_windows - len(larger), len(smaller)
        ):  # Earlier entries are paired with empty windows.
            load, indices = heapq.heappop(larger)
            smaller[i] = (load + smaller[i][0], indices + smaller[i][1])
        for window in smaller:
            heapq.heappush(larger, window)
        max_load = max(max_load, other_max_load, max(smaller)[0])
        min_load = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(partitions, (min_load - max_load, tiebreaker, max_load, larger))
    return partitions[0][3] if partitions else []


def _compute_piece_lengths(
    num_tokens: int, capacity: int, min_tail_tokens: int
) -> list[int]:
    if num_tokens <= capacity:
        return [num_tokens]
    lengths = [capacity] * (num_tokens // capacity)
    tail = num_tokens % capacity
    while tail >= 2 * min_tail_tokens:
        lengths.append(tail - tail // 2)
        tail //= 2
    return [*lengths, tail] if tail else lengths


def _tokenize_and_split(
    batches: Batches,
    tokenizer: SharedTokenizer,
    end_id: int,
    capacity: int,
    min_tail_tokens: int,
) -> Batches:
    for doc_ids, token_ids, token_counts in tokenizer.encode(batches, end_id):
        lengths_by_doc = [
            _compute_piece_lengths(count, capacity, min_tail_tokens)
            for count in token_counts.tolist()
        ]
        lengths = np.concatenate(lengths_by_doc)
        doc_indices = lengths_to_parent_indices(
            [len(piece_lengths) for piece_lengths in lengths_by_doc]
        )
        offsets = lengths_to_offsets(lengths)
        encoded_doc_ids = doc_ids.dictionary_encode(
            null_encoding="encode"
        ).indices.to_numpy()
        yield pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indices),
                "start": offsets[:-1] - lengths_to_offsets(token_counts)[doc_indices],
                "length": lengths,
                "doc_tokens": token_counts[doc_indices],
                "ids": to_binary_array(token_ids, offsets),
                "shares_id": np.bincount(encoded_doc_ids)[encoded_doc_ids[doc_indices]]
                > 1,
            }
        )


def _assign_sequences(pieces: pa.Table, capacity: int, max_padding: float) -> pa.Table:
    base_sequence_id = pieces["group"][0].as_py() << 32
    pieces = pieces.drop_columns("group").sort_by(
        [(name, "ascending") for name in ("doc_id", "start", "ids")]
    )
    windows, max_length = pack_windows(pieces["length"].to_pylist(), capacity), capacity
    num_tokens = pieces["length"].to_numpy().sum()
    while (len(windows) - 1) * capacity * (1 - max_padding) > num_tokens and (
        max_length := max_length // 2
    ):
        pieces = _split_long_pieces(pieces, max_length, capacity)
        windows = pack_windows(pieces["length"].to_pylist(), capacity)
    pieces = pieces.take(np.concatenate(windows))
    piece_counts = [len(window) for window in windows]
    token_offsets = lengths_to_offsets(pieces["length"].to_numpy())
    window_indices = lengths_to_parent_indices(piece_counts)
    offsets = (
        token_offsets[:-1]
        - token_offsets[lengths_to_offsets(piece_counts)[window_indices]]
    )
    return pieces.append_column(
        "sequence_id", [base_sequence_id + window_indices]
    ).append_column("offset", [offsets])


def _split_long_pieces(pieces: pa.Table, max_length: int, capacity: int) -> pa.Table:
    """Halve each piece that is longer than ``max_length`` but shorter than a full window."""
    lengths = pieces["length"].to_numpy()
    old_offsets = lengths_to_offsets(lengths)
    should_split = (lengths > max_length) & (lengths < capacity)
    offsets = np.union1d(old_offsets, (old_offsets[:-1] + lengths // 2)[should_split])
    parent_indices = lengths_to_parent_indices(1 + should_split)
    updated_columns = {
        "start": pieces["start"].to_numpy()[parent_indices]
        + offsets[:-1]
        - old_offsets[parent_indices],
        "length": np.diff(offsets),
        "ids": to_binary_array(
            unpack_binary_array(pieces["ids"].combine_chunks())[0].view(TOKEN_DTYPE),
            offsets,
        ),
    }
    return pa.table(
        {
            name: updated_columns.get(name, pieces[name].take(parent_indices))
            for name in pieces.column_names
        }
    )
