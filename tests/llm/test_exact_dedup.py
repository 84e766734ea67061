"""Test exact deduplication against the reference SQL and under fingerprint collisions."""

import hashlib
import random

import pytest

from fleetgauge.llm import exact_dedup
from fleetgauge.llm.definitions import EXACT_DUPLICATES_SQL
from fleetgauge.llm.queries import exact_duplicates
from tests.building import without_broadcasts
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def test_sample_matches_reference_sql(spark, sample_dir):
    with connect_duckdb(sample_dir) as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(EXACT_DUPLICATES_SQL)
        result_df = exact_duplicates(spark, sample_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_combined_chunk_hashes_match_polynomial_hash_of_full_text(spark, chunk_bytes):
    text = "Chunks May End Within a Character: éÉ漢🙂" * 5
    data = text.encode().lower()
    polynomial = sum(
        byte * exact_dedup.HASH_BASE**position for position, byte in enumerate(data)
    )
    result_df = exact_dedup.compute_fingerprints(
        documents(spark, [(1, text)] * 2), chunk_bytes
    ).select("fingerprint.*")
    assert_same_rows(
        result_df, [(len(data), *[polynomial % prime for prime in exact_dedup.PRIMES])]
    )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(9)
    texts = [
        "same" + "".join(rng.choices("aAb", k=2)) + rng.choice("éÉ") for _ in range(60)
    ] + ["samexxé"]
    expected = []
    for doc_id, text in enumerate(texts):
        group = [
            other_id
            for other_id in range(len(texts))
            if texts[other_id].encode().lower() == text.encode().lower()
        ]
        digest = hashlib.sha256(text.encode().lower()).hexdigest()
        expected.append((doc_id, max(group), len(group), doc_id == max(group), digest))
    docs_df = documents(without_broadcasts(spark), enumerate(texts))
    assert_same_rows(
        exact_dedup.find_exact_duplicate_groups(docs_df, chunk_bytes=3, primes=[5]),
        expected,
    )


def test_long_texts_are_compared_in_full(spark):
    docs_df = documents(
        spark, [(1, LONG_TEXT + "a"), (2, LONG_TEXT + "A"), (3, LONG_TEXT + "c")]
    )
    result_df = exact_dedup.find_exact_duplicate_groups(docs_df, primes=[2])
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 2), (2, 2), (3, 3)])


def test_edge_case_rows(spark):
    result_df = exact_dedup.find_exact_duplicate_groups(
        make_edge_case_docs_df(spark)
    ).drop("text_sha256")
    expected = [
        (doc_id, doc_id, 1, True) if text else (doc_id, 2, 3, doc_id == 2)
        for doc_id, text in set(EDGE_CASE_DOCS)
    ]
    assert_same_rows(result_df, expected)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_edge_case_docs_df(spark)
    deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(EDGE_CASE_DOCS) - {(1, None), (None, None)},
    )


def test_empty_input(spark):
    assert exact_dedup.find_exact_duplicate_groups(documents(spark, [])).isEmpty()
