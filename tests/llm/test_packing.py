"""Test sequence packing with exact round trips, and Karmarkar-Karp against a reference implementation."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm.packing import (
    assemble_sequences,
    partition_karmarkar_karp,
    pack_windows,
    pack_documents,
)
from fleetgauge.llm.queries import packed_pieces
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
    generate_text,
    stored,
    encode_texts,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def count_tokens_per_window(placements: list[tuple]) -> list[int]:
    """Count tokens per window from (sequence_id, offset, length) rows, asserting they are contiguous from offset 0."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


def test_sample_tokens_are_packed_exactly_once_with_low_padding(spark, sample_dir):
    doc_ids, texts = zip(*stored(sample_dir, "documents", "doc_id", "text"))
    expected = dict(zip(doc_ids, encode_texts(texts, end_id=1)))
    packed_counts = defaultdict(int)
    pieces = sorted(packed_pieces(spark, sample_dir).collect())
    for doc_id, start, length, checksum, doc_tokens, _, _ in pieces:
        assert start == packed_counts[doc_id] and doc_tokens == len(expected[doc_id])
        assert checksum == zlib.crc32(
            np.array(expected[doc_id][start : start + length], "<u4")
        )
        assert length == doc_tokens or doc_tokens > 2048
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in expected.items()
    }
    token_counts = count_tokens_per_window(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert max(token_counts) <= 2048 and np.mean(token_counts) > 0.97 * 2048


def test_karmarkar_karp_matches_dense_reference_implementation():
    rng = random.Random(8)
    for num_windows in (1, 2, 3, 7, 50):
        lengths = [rng.randrange(1, 10**9) for _ in range(40)]
        partitions = [[0] * (num_windows - 1) + [length] for length in lengths]
        while len(partitions) > 1:
            partitions.sort(key=lambda loads: loads[-1] - loads[0])
            partitions.append(
                sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
            )
        windows = partition_karmarkar_karp(lengths, num_windows)
        assert sorted(load for load, _ in windows) == [
            load for load in partitions[0] if load
        ]
        assert all(
            load == sum(lengths[index] for index in indices)
            for load, indices in windows
        )


def test_window_count_increases_until_all_pieces_fit():
    # Karmarkar-Karp splits these lengths 14/16, although a 15/15 split exists.
    assert [len(pack_windows([8, 7, 6, 5, 4], capacity)) for capacity in (16, 15)] == [
        2,
        3,
    ]
    assert sorted(pack_windows([1025] * 500, 2048)) == [
        [position] for position in range(500)
    ]
    assert pack_windows([], 2048) == []


@pytest.mark.parametrize(("max_padding", "max_windows"), [(0.03, 54), (1.0, 100)])
def test_documents_just_over_half_capacity_are_split_only_to_reduce_padding(
    spark, max_padding, max_windows
):
    text = " the of and to" * 8
    [expected] = encode_texts([text], end_id=1)
    pieces = sorted(
        pack_documents(
            documents(spark, enumerate([text] * 100)),
            1,
            capacity=64,
            max_padding=max_padding,
        ).collect()
    )
    assert (
        len(expected) == 33
        and b"".join(piece.ids for piece in pieces)
        == np.array(expected * 100, "<u4").tobytes()
    )
    assert all(
        np.frombuffer(piece.ids, "<u4").tolist()
        == expected[piece.start :][: piece.length]
        for piece in pieces
    )
    token_counts = count_tokens_per_window(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert (
        max(token_counts) <= 64
        and len(token_counts) <= max_windows
        and (len(pieces) == 100) == (max_padding == 1)
    )


def test_groups_do_not_depend_on_partitioning(spark):
    docs_df = documents(
        spark, [(seed, generate_text(seed % 40, seed % 50)) for seed in range(200)]
    )
    first_df, second_df = (
        pack_documents(df, 1, capacity=64, bytes_per_group=20_000)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert_same_rows(first_df, second_df)
    assert first_df.select(F.shiftright("sequence_id", 32)).distinct().count() > 2


def test_duplicate_rows_are_distributed_across_groups(spark):
    pieces_df = pack_documents(
        documents(spark, [(7, "copy")] * 900), 1, bytes_per_group=26_000
    )
    group_sizes = [
        size
        for _, size in collect_rows(
            pieces_df.groupBy(F.shiftright("sequence_id", 32)).count()
        )
    ]
    assert sum(group_sizes) == 900 and max(group_sizes) < 200


def test_assembled_sequences_contain_documents_and_padding(spark):
    texts = [generate_text(seed, seed) for seed in range(8)]
    sequences_df = assemble_sequences(
        pack_documents(documents(spark, enumerate(texts)), 1, capacity=64),
        pad_id=50256,
        capacity=64,
    )
    actual = []
    for _, num_tokens, lengths, token_bytes in collect_rows(sequences_df):
        *pieces, padding = np.split(
            np.frombuffer(token_bytes, "<u4"), np.cumsum(lengths)
        )
        assert padding.tolist() == [50256] * (64 - num_tokens)
        actual += [piece.tolist() for piece in pieces]
    assert sorted(actual) == sorted(encode_texts(texts, end_id=1))


def test_edge_case_rows(spark):
    pieces = pack_documents(make_edge_case_docs_df(spark), 1).collect()
    doc_lengths = [
        len(token_ids)
        for token_ids in encode_texts([text for _, text in EDGE_CASE_DOCS], end_id=1)
    ]
    first_pieces = [
        (piece.doc_id, piece.doc_tokens) for piece in pieces if piece.start == 0
    ]
    assert_same_rows(
        first_pieces,
        [(doc_id, length) for (doc_id, _), length in zip(EDGE_CASE_DOCS, doc_lengths)],
    )
    token_counts = count_tokens_per_window(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces]
    )
    assert sum(token_counts) == sum(doc_lengths) and max(token_counts) == 2048


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), 1).isEmpty()
