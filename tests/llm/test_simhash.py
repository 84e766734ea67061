"""Test SimHash grouping against a brute-force comparison of all fingerprint pairs."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from fleetgauge.llm import simhash
from fleetgauge.llm.queries import near_duplicates
from tests.building import without_broadcasts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    find_connected_components,
    make_edge_case_docs_df,
    generate_text,
    stored,
    table,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def brute_force_groups(fingerprints, max_distance: int = 2) -> dict[int, set]:
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


def test_sample_matches_brute_force(spark, sample_dir):
    fingerprints = {
        doc_id: plain_fingerprint(text)
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    }
    groups = brute_force_groups(fingerprints.values())
    expected = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(
                other_id
                for other_id in fingerprints
                if fingerprints[other_id] in groups[fingerprint]
            ),
        )
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    assert_same_rows(near_duplicates(spark, sample_dir), expected)


def test_fingerprints_match_reference_implementation():
    texts = [
        "",
        " \n",
        "One",
        "two Words",
        "a b c d",
        "É é x\x1cy\x0bz\x85 w",
        "x " * 70_000,
        generate_text(301, seed=1),
    ]
    assert [simhash.fingerprint(text.encode()) % 2**64 for text in texts] == list(
        map(plain_fingerprint, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_capacity"), [(0, 512), (1, 512), (2, 512), (2, 3), (3, 512)]
)
def test_grid_components_match_brute_force_even_with_oversized_cells(
    spark, max_distance, cell_capacity
):
    rng, fingerprints = random.Random(5), [
        0,
        2**64 - 1,
        0x3333333333333333,
        0x5555555555555555,
    ]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    # These have the same bit counts in every segment, so only the exact comparison can tell them apart.
    fingerprints += [
        int("".join(rng.choices("3569ac", k=4)) + "3" * 12, 16) for _ in range(100)
    ]
    fingerprints = {value - (value >> 63 << 64) for value in fingerprints}
    fingerprints_df = table(
        without_broadcasts(spark), "fingerprint bigint", zip(fingerprints)
    )
    edges = collect_rows(
        simhash.build_fingerprint_edges(fingerprints_df, max_distance, cell_capacity)
    )
    assert find_connected_components(fingerprints, edges) == brute_force_groups(
        fingerprints, max_distance
    )


def test_edge_case_rows(spark):
    result_df = simhash.find_near_duplicate_groups(
        make_edge_case_docs_df(without_broadcasts(spark))
    )
    expected = [
        (doc_id, doc_id if text and text.strip() else 1)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(result_df.select("doc_id", "component_id"), expected)


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_edge_case_docs_df(spark)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(EDGE_CASE_DOCS) - {(2, ""), (3, " \t\n"), (None, None)},
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).isEmpty()
