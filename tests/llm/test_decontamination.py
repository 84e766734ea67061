"""Test benchmark decontamination against a brute-force search of all item-document alignments."""

import random
import re

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from fleetgauge.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from fleetgauge.llm.queries import benchmark_contamination
from tests.building import without_broadcasts
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    documents,
    make_edge_case_docs_df,
    generate_text,
    stored,
    table,
    with_conflicting_columns,
)

pytestmark = pytest.mark.usefixtures("side_by_side")

BENCHMARK_SCHEMA = "item_id bigint, text string"
# With seed_capacity=0, every seed is treated as a hot key.
OVERLAP_RULES = [OverlapRule(), OverlapRule(seed_capacity=0)]


def brute_force_overlaps(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def hash_words(text: str) -> list[int]:
        return [hash(word) for word in re.findall(r"[^\W_]+", text.lower())]

    windows = [
        (item_id, window)
        for item_id, text in items
        for window in sliding_window_view(hash_words(text), 13)
    ]
    item_ids = np.array([item_id for item_id, _ in windows])
    item_columns = np.array([window for _, window in windows]).T
    expected = []
    for doc_id, text in docs:
        matched_ids = []
        if len(word_hashes := hash_words(text)) >= 13:
            match_counts = np.zeros((len(word_hashes) - 12, len(item_ids)), np.int8)
            for doc_column, item_column in zip(
                sliding_window_view(word_hashes, 13).T, item_columns
            ):
                match_counts += doc_column[:, None] == item_column
            matched_ids = sorted(
                set(item_ids[(match_counts >= 11).any(axis=0)].tolist())
            )
        expected.append((doc_id, bool(matched_ids), matched_ids))
    return expected


def test_sample_matches_brute_force(spark, sample_dir):
    docs = stored(sample_dir, "documents", "doc_id", "text")
    items = stored(sample_dir, "benchmark", "item_id", "text")
    expected = brute_force_overlaps(docs, items)
    assert any(contaminated for _, contaminated, _ in expected)
    assert_same_rows(
        benchmark_contamination(spark, sample_dir).drop("longest_overlap"), expected
    )


@pytest.mark.parametrize("rule", OVERLAP_RULES)
def test_passages_with_random_substitutions_match_brute_force(spark, rule):
    rng = random.Random(7)
    items = [(seed, generate_text(30, seed)) for seed in range(5)]
    docs = []
    for doc_id in range(600):
        start = rng.randrange(18)
        passage = rng.choice(items)[1].split()[start : start + rng.randint(11, 15)]
        for position in rng.sample(range(len(passage)), rng.randint(0, 4)):
            passage[position] = "changed"
        prefix = generate_text(rng.randrange(3), 10 + doc_id)
        suffix = generate_text(rng.randrange(3), 9)
        docs.append((doc_id, " ".join([prefix, *passage, suffix])))
    expected = brute_force_overlaps(docs, items)
    session = without_broadcasts(spark)
    assert 100 < sum(contaminated for _, contaminated, _ in expected) < 500
    result_df = flag_contamination(
        documents(session, docs), table(session, BENCHMARK_SCHEMA, items), rule
    )
    assert_same_rows(result_df.drop("longest_overlap"), expected)


def test_common_phrase_is_flagged_only_with_enough_context_from_one_item(spark):
    rng = random.Random(8)
    phrase = generate_text(9, seed=1000)
    items = [
        (seed, f"{generate_text(3, seed)} {phrase} {generate_text(3, 100 + seed)}")
        for seed in range(60)
    ]
    docs = [
        (
            doc_id,
            f"{generate_text(6, 2000 + doc_id)} {phrase} {generate_text(6, 3000 + doc_id)}",
        )
        for doc_id in range(200)
    ]
    for doc_id in range(200, 400):
        passage = rng.choice(items)[1].split()
        for position in rng.sample([0, 1, 2, 12, 13, 14], rng.randint(2, 4)):
            passage[position] = "changed"
        docs.append((doc_id, " ".join(passage)))
    expected = brute_force_overlaps(docs, items)
    assert 50 < sum(contaminated for _, contaminated, _ in expected) < 200
    result_df = flag_contamination(
        documents(spark, docs), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(result_df.drop("longest_overlap"), expected)


@pytest.mark.parametrize("rule", OVERLAP_RULES)
def test_find_overlaps_ignores_case_and_punctuation(spark, rule):
    item = generate_text(30, seed=1).replace("ß", "s")
    short_item = generate_text(8, seed=2)
    too_short_item = generate_text(7, seed=3)
    reworded = [
        word if position % 7 != 3 else "other"
        for position, word in enumerate(item.upper().split())
    ]
    docs = [
        (1, f"{generate_text(50, 4)} “{'”,\n'.join(reworded)} {generate_text(50, 5)}"),
        (2, f"before {short_item} after {too_short_item}"),
        (3, " ".join([*short_item.split()[:6], "other", short_item.split()[7]])),
    ]
    result_df = find_overlaps(
        documents(spark, docs),
        table(
            spark,
            BENCHMARK_SCHEMA,
            [(10, item), (11, short_item), (12, too_short_item)],
        ),
        rule,
    )
    assert_same_rows(result_df, [(1, 10, 50, 30, 4), (2, 11, 1, 8, 0)])


def test_rejects_masks_that_could_miss_a_window():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("11111101",))


def test_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    benchmark_df = with_conflicting_columns(
        table(
            spark,
            BENCHMARK_SCHEMA,
            [(1, suffix), (1, suffix), (None, suffix), (2, None), (3, "")],
        )
    )
    docs_df = make_edge_case_docs_df(spark)
    expected = [
        (doc_id, True, [1], 20) if text == LONG_TEXT else (doc_id, False, [], 0)
        for doc_id, text in EDGE_CASE_DOCS
    ]
    assert_same_rows(flag_contamination(docs_df, benchmark_df), expected)
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_DOCS[:-1])


def test_rows_with_duplicate_or_null_ids_are_filtered_independently(spark):
    leaked_text = generate_text(20, seed=1)
    docs_df = documents(
        spark,
        [(1, leaked_text), (1, "clean"), (None, leaked_text), (None, "clean too")],
    )
    assert_same_rows(
        drop_contaminated(docs_df, table(spark, BENCHMARK_SCHEMA, [(1, leaked_text)])),
        [(1, "clean"), (None, "clean too")],
    )


@pytest.mark.parametrize(("num_docs", "num_items"), [(0, 1), (1, 0)])
def test_empty_inputs(spark, num_docs, num_items):
    rows = [(1, generate_text(20, seed=1))]
    result_df = flag_contamination(
        documents(spark, rows[:num_docs]),
        table(spark, BENCHMARK_SCHEMA, rows[:num_items]),
    )
    assert_same_rows(result_df, [(1, False, [], 0)][:num_docs])
