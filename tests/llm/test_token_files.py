"""Test token files with exact round trips."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import pfor
from fleetgauge.llm.queries import stored_tokens
from fleetgauge.llm.token_files import (
    TokenFileReader,
    read_token_files,
    write_token_files,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
    generate_text,
    stored,
    encode_texts,
)

use_thread_pool = pytest.mark.usefixtures("side_by_side")


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(1, 700), st.integers(0, 32), st.integers(0, 32), st.floats(0, 1))
def test_pfor_blocks_round_trip(size, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(size)
    values = rng.integers(
        0, 1 << np.where(rng.random(size) < 0.1, outlier_bits, typical_bits)
    )
    values += rng.integers(0, 2**32 - values.max())
    data, block_sizes = pfor.encode(values, percentile)
    assert (
        pfor.decode(data, np.cumsum(block_sizes) - block_sizes)[:size].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 4
    values[5] += 0x1234 << 2
    header = (1000).to_bytes(4, "little") + bytes([2, 1, 3])
    exception = bytes([5, 0x34, 0x12])
    assert (
        pfor.encode(values)[0].tobytes()
        == header + bytes([0b11100100] * 32) + exception
    )


@use_thread_pool
def test_sample_round_trips_in_doc_id_order(spark, sample_dir):
    doc_ids, texts = zip(*sorted(stored(sample_dir, "documents", "doc_id", "text")))
    expected, offset = [], 0
    for doc_id, token_ids in zip(doc_ids, encode_texts(texts, end_id=0)):
        expected.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    assert_same_rows(stored_tokens(spark, sample_dir), expected)


@use_thread_pool
def test_files_sorted_by_name_form_token_stream_and_support_random_access(
    spark, tmp_path
):
    texts = [generate_text(100, seed) for seed in range(100)]
    output_dir = tmp_path / "token files"
    write_token_files(
        documents(spark, enumerate(texts)), str(output_dir), 0, tokens_per_file=1000
    )
    token_stream = []
    for path in sorted(output_dir.glob("*.pfor")):
        with pa.OSFile(str(path)) as source:
            reader = TokenFileReader(source)
            token_ids = reader.ids(0, reader.num_tokens).tolist()
            assert (
                len(token_ids) < 1500
                and reader.ids(127, 131).tolist() == token_ids[127:258]
                and not len(reader.ids(len(token_ids), 0))
            )
            with pytest.raises(IndexError):
                reader.ids(1, len(token_ids))
        token_stream += token_ids
    assert token_stream == sum(encode_texts(texts, end_id=0), [])

    # Simulate a partial file left by a task that failed mid-write.
    Path(output_dir, "_unfinished").write_bytes(path.read_bytes()[:-1])
    assert read_token_files(spark, str(output_dir)).count() == 100
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(path.read_bytes()[:-1]))
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), str(output_dir), 0)


@use_thread_pool
@pytest.mark.parametrize("num_rows", [0, len(EDGE_CASE_DOCS)])
def test_edge_case_rows_and_empty_input(spark, tmp_path, num_rows):
    write_token_files(
        make_edge_case_docs_df(spark).limit(num_rows), tmp_path.as_uri(), 0
    )
    rows = sorted(
        collect_rows(read_token_files(spark, tmp_path.as_uri())), key=lambda row: row[1]
    )
    expected = zip(
        [doc_id for doc_id, _ in EDGE_CASE_DOCS[:num_rows]],
        encode_texts([text for _, text in EDGE_CASE_DOCS], end_id=0),
    )
    assert_same_rows(
        [
            (doc_id, np.frombuffer(token_bytes, "<u4").tolist())
            for doc_id, _, _, token_bytes in rows
        ],
        expected,
    )
    assert [row[0] for row in rows] == [
        None,
        None,
        -(2**63),
        1,
        2,
        3,
        4,
        4,
        5,
        5,
        2**63 - 1,
    ][:num_rows]
    assert [row[1] for row in rows] == [
        sum(row[2] for row in rows[:index]) for index in range(num_rows)
    ]
