"""Test union-find, candidate buckets, skew joins, prefix sums, word hashes and the Bloom filter against brute force."""

import random
import re
from collections import defaultdict
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm import bloom
from fleetgauge.llm.batches import mix64, slice_batches
from fleetgauge.llm.buckets import find_candidate_buckets
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.frames import skew_aware_join, with_exclusive_prefix_sum
from fleetgauge.llm.words import Words
from tests.building import without_broadcasts
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import find_connected_components, table

in_threads = pytest.mark.usefixtures("side_by_side")


@in_threads
@pytest.mark.parametrize("links_per_task", [400, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1400), 400)),
        *[(-(2**63), leaf) for leaf in range(2000, 2700)],
        *[(rng.randrange(5000, 5600), rng.randrange(5000, 5600)) for _ in range(300)],
        (7000, 7000),
    ]
    actual = defaultdict(list)
    for node, component in collect_rows(
        connected_components(table(spark, "a bigint, b bigint", edges), links_per_task)
    ):
        actual[component].append(node)
    expected = {
        tuple(sorted(group))
        for group in find_connected_components(chain(*edges), edges).values()
    }
    assert sorted(tuple(sorted(nodes)) for nodes in actual.values()) == sorted(expected)
    assert all(component in nodes for component, nodes in actual.items())


@in_threads
def test_candidate_buckets_require_multiple_distinct_members(spark):
    rng = random.Random(2)
    bucket_ids = mix64(np.arange(900)).tolist()
    entries = [(rng.choice(bucket_ids[2:]), rng.randrange(5)) for _ in range(1000)]
    entries += [(bucket_ids[0], member) for member in range(500)] + [
        (bucket_ids[1], 7)
    ] * 50

    def extract_entries(batches):
        return (
            np.unique([batch["bucket"].to_numpy(), batch["member"].to_numpy()], axis=1)
            for batch in batches
        )

    def get_member_sets(rows: list[tuple]) -> set[frozenset]:
        return {
            frozenset(member for row_bucket, member in rows if row_bucket == bucket)
            for bucket in dict(rows)
        }

    schema = "bucket bigint, member bigint"
    extra_entries = [(bucket_ids[0], 999)]
    actual = find_candidate_buckets(
        table(spark, schema, entries).union(table(spark, schema, extra_entries)),
        extract_entries,
        30_000_000,
    )
    expected = {
        members
        for members in get_member_sets(entries + extra_entries)
        if len(members) > 1
    }
    assert get_member_sets(rows := collect_rows(actual)) == expected and len(
        rows
    ) == sum(map(len, expected))


@in_threads
def test_hot_bucket_formed_only_after_shuffle_retains_all_members(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 8)

    def extract_entries(batches):
        return ((np.full(len(batch), 7), batch["id"].to_numpy()) for batch in batches)

    actual = find_candidate_buckets(
        spark.range(1003), extract_entries, 100, entries_per_shard=50
    )
    assert_same_rows(actual, [(7, member) for member in range(1003)])


@in_threads
@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_join_matches_regular_join_and_splits_hot_key(spark, how):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_df = session.range(0, 6000, 1, 1).selectExpr(
        "id", "greatest(id % 100 - 59, 0) AS key"
    )
    lookup_df = session.range(0, 60, 2).selectExpr("id AS key", "string(id) AS name")
    actual = skew_aware_join(
        skewed_df, lookup_df, "key", "id", how, min_rows_per_slice=200
    )
    assert_same_rows(actual, collect_rows(skewed_df.join(lookup_df, "key", how)))
    partition_counts = collect_rows(
        actual.groupBy("key", F.spark_partition_id()).count()
    )
    hot_key_counts = [count for key, _, count in partition_counts if key == 0]
    assert sum(hot_key_counts) == 3600 and max(hot_key_counts) < 1800


@in_threads
def test_exclusive_prefix_sum_accumulates_across_blocks(spark):
    df = spark.range(50).select(
        "id", (F.col("id") % 2).alias("key"), F.floor(F.col("id") / 7).alias("block")
    )
    totals = with_exclusive_prefix_sum(df, "total", F.col("id"), "key", "block", ["id"])
    assert_same_rows(
        totals.select("id", "total"),
        [(row, sum(range(row % 2, row, 2))) for row in range(50)],
    )


@in_threads
@pytest.mark.parametrize(
    ("max_bits", "max_strangers"), [(bloom.MAX_BITS, 0), (1 << 10, 5000)]
)
def test_bloom_filter_respects_size_limit_and_has_no_false_negatives(
    spark, max_bits, max_strangers
):
    hashes = mix64(np.arange(10_000))
    bitmap = bloom.build_bloom_filter(
        table(spark, "hash bigint", zip(hashes[:5000].tolist())), max_bits
    )
    hit_indices = bloom.probe_bloom_filter(bitmap, hashes)
    assert bitmap.nbytes * 8 <= max_bits
    assert (
        hit_indices[:5000].tolist() == list(range(5000))
        and len(hit_indices) <= 5000 + max_strangers
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbéÉ1 \n.’\0漢字"), min_size=1, max_size=5))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words(pa.array([text.encode() for text in texts]))
    expected = [re.findall("[abé1]+|[漢字]", text.lower()) for text in texts]
    assert np.diff(words.bounds).tolist() == [len(doc_words) for doc_words in expected]
    for max_chars in (None, 2):
        prefixes = [word[:max_chars] for word in chain(*expected)]
        hashes = words.hashes(max_chars).tolist()
        assert len(set(prefixes)) == len(set(hashes)) == len(set(zip(prefixes, hashes)))


def test_slices_cover_batch_and_contain_at_most_one_long_text():
    texts = [b"x" * size for size in (0, 5000, 5000, *[100] * 50)]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", 1000)
    ]
    assert list(chain(*slices)) == texts
    assert all(sum(map(len, slice_texts[1:])) < 1000 for slice_texts in slices)
