"""Test fuzzy line deduplication against a brute-force comparison of all line pairs."""

import random
from array import array
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm.frames import document_key
from fleetgauge.llm.line_dedup import _get_lines_at_positions, dedup_lines
from fleetgauge.llm.minhash import LineSimilarity
from fleetgauge.llm.queries import deduplicated_lines
from tests.building import without_broadcasts
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    find_connected_components,
    make_edge_case_docs_df,
    generate_text,
    stored,
    table,
)

use_thread_pool = pytest.mark.usefixtures("side_by_side")


def shingles(line: str) -> set[str]:
    return {line.lower()[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(a: set, b: set) -> float:
    return (intersection_size := len(a & b)) / (len(a) + len(b) - intersection_size)


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    lines_by_doc = {doc_id: text.split("\n") for doc_id, text in rows}
    first_positions = {}
    for doc_id in sorted(lines_by_doc):
        for index, line in enumerate(lines_by_doc[doc_id]):
            first_positions.setdefault(line.strip(" \t\r"), (doc_id, index))
    distinct_lines = [line for line in first_positions if line]
    shingle_sets = list(map(shingles, distinct_lines))
    inverted_index = defaultdict(lambda: array("q"))
    edges = []
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    for index, shingle_set in enumerate(shingle_sets):
        # Count the shingles this line shares with each earlier line.
        shared_counts = np.bincount(
            np.frombuffer(
                b"".join(inverted_index[shingle] for shingle in shingle_set), np.int64
            ),
            minlength=index,
        )
        edges += [
            (index, other_index)
            for other_index in np.flatnonzero(
                5 * shared_counts
                >= 4 * (len(shingle_set) + sizes[:index] - shared_counts)
            )
        ]
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    groups = find_connected_components(range(len(distinct_lines)), edges)
    retained_positions = {
        min(first_positions[distinct_lines[index]] for index in group)
        for group in groups.values()
    }
    expected = []
    for doc_id, lines in lines_by_doc.items():
        removed_indices = [
            index
            for index, line in enumerate(lines)
            if line.strip(" \t\r") and (doc_id, index) not in retained_positions
        ]
        text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        expected.append((doc_id, text, len(lines), removed_indices))
    return expected


def mutate_line(line: str, num_changes: int, rng: random.Random) -> str:
    characters = list(line)
    for position in rng.sample(range(len(line)), num_changes):
        characters[position] = rng.choice("0123456789")
    return "".join(characters)


@use_thread_pool
def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_line_dedup(stored(sample_dir, "documents", "doc_id", "text"))
    assert_same_rows(deduplicated_lines(spark, sample_dir), expected)


@use_thread_pool
@pytest.mark.parametrize("lines_per_block", [7, 256])
def test_near_duplicate_chains_and_dense_clusters_match_brute_force(
    spark, lines_per_block
):
    rng, lines = random.Random(3), [generate_text(40, seed=1)]
    for _ in range(30):
        lines.append(mutate_line(lines[-1], 3, rng))
    lines += [
        mutate_line(generate_text(40, seed=2), rng.randint(0, 9), rng)
        for _ in range(150)
    ]
    lines += [mutate_line(line, 1, rng) for line in lines[-40:]]
    lines += ["Subscribe to our made-up letter"] * 100 + [
        "",
        "  ",
        "ab",
        "AB ",
        "abc",
        "漢字 🙂 text",
        "漢字 🙂 TEXT",
    ]
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::40])) for doc_id in range(40)]
    result_df = dedup_lines(
        documents(without_broadcasts(spark), rows), lines_per_block=lines_per_block
    )
    assert_same_rows(result_df, brute_force_line_dedup(rows))


@use_thread_pool
def test_documents_without_requested_lines_are_filtered_before_shuffle(spark):
    docs_df = (
        without_broadcasts(spark)
        .range(100)
        .selectExpr("id AS doc_id", "concat('title\\nline ', id) AS text")
    )
    positions_df = (
        docs_df.filter("doc_id IN (3, 7)")
        .select(document_key())
        .selectExpr("doc", "1 AS line_no")
    )
    lines_df = _get_lines_at_positions(docs_df, positions_df)
    plan = lines_df._jdf.queryExecution().executedPlan().toString()
    assert "may_be_wanted" in plan[: plan.index("Range (")].rpartition("Exchange")[2]
    assert_same_rows(lines_df, [("line 3",), ("line 7",)])


def test_similarity_threshold_is_exact_and_inclusive():
    lines = pa.array([b"abcdefghi", b"abcdefgh", b"abcdefg"])
    left_indices, right_indices = LineSimilarity().similar_pairs(
        lines, np.array([3, 3, 3])
    )
    assert list(zip(left_indices, right_indices)) == [(0, 1)]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abB漢🙂", min_size=1, max_size=14), min_size=1, max_size=12),
    st.sampled_from([0.2, 0.8]),
)
def test_similar_pairs_match_exact_jaccard_on_unicode_text(lines, threshold):
    column = pa.array([line.encode() for line in lines])
    stops = np.full(len(lines), len(lines))
    pairs = combinations(range(len(lines)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if jaccard(shingles(lines[a]), shingles(lines[b])) >= threshold
    ]
    assert (
        list(zip(*LineSimilarity(threshold).similar_pairs(column, stops))) == expected
    )


@pytest.mark.parametrize(("num_words", "num_changes"), [(9, 1), (60, 8)])
def test_lsh_bands_have_high_recall_just_above_threshold(num_words, num_changes):
    rng = random.Random(4)
    pairs = [
        (line := generate_text(num_words, seed), mutate_line(line, num_changes, rng))
        for seed in range(2000)
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85]
    left_keys, right_keys = (
        LineSimilarity().band_keys(pa.array([line.encode() for line in lines]))
        for lines in zip(*pairs)
    )
    assert len(pairs) > 1000 and (left_keys == right_keys).any(axis=1).mean() > 0.995
    assert not (left_keys == np.roll(right_keys, 1, axis=0)).any()


@use_thread_pool
def test_edge_case_rows(spark):
    expected = [
        (doc_id, text, len(text.split("\n")) if text else 0, [])
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(dedup_lines(make_edge_case_docs_df(spark)), expected)


@use_thread_pool
def test_duplicate_line_is_kept_in_row_with_non_null_id(spark):
    result_df = dedup_lines(
        documents(spark, [(None, "shared line\nown"), (9, "Shared line\r\n")])
    )
    assert_same_rows(result_df, [(None, "own", 2, [0]), (9, "Shared line\r\n", 2, [])])


@use_thread_pool
def test_deduplicates_lines_with_invalid_utf8(spark):
    line = (
        generate_text(30, seed=1).encode() + b"\xff\xe2\x82"
    )  # Intentionally invalid UTF-8.
    docs_df = table(spark, "doc_id bigint, text binary", [(1, line), (2, line + b"!")])
    result_df = dedup_lines(docs_df.withColumn("text", docs_df["text"].cast("string")))
    assert_same_rows(result_df.select("doc_id", "removed_lines"), [(1, []), (2, [0])])


@use_thread_pool
def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
