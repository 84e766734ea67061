"""Test rendezvous sharding against a reference implementation and check its stability properties."""

import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from fleetgauge.llm.queries import document_shards
from fleetgauge.llm.sharding import assign_shards, find_shard_moves, rendezvous_shard
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_DOCS, documents, make_edge_case_docs_df, stored

pytestmark = pytest.mark.usefixtures("side_by_side")


def get_expected_shard(doc_id: int, num_shards: int) -> int:
    seed = xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
    return max(
        range(num_shards),
        key=lambda shard: xxh64_intdigest(shard.to_bytes(4, "little"), seed),
    )


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert_same_rows(
        assignments,
        [(shard, slot) for shard, size in shard_sizes.items() for slot in range(size)],
    )


def test_sample_matches_reference_without_python_udfs(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(text.encode()) + 1,
            zlib.crc32(text.encode()),
            "key",
            get_expected_shard(doc_id, 8),
            get_expected_shard(doc_id, 9),
        )
        for doc_id, text in stored(sample_dir, "documents", "doc_id", "text")
    ]
    result_df = document_shards(spark, sample_dir)
    assert_same_rows(result_df.drop("slot"), expected)
    assert_contiguous_slots(collect_rows(result_df.select("shard", "slot")))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        name in plan for name in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = [1, 0, 2.5, 0.5]
    shard_sizes = dict(
        collect_rows(
            spark.range(80_000).groupBy(rendezvous_shard(F.col("id"), weights)).count()
        )
    )
    assert [shard_sizes.get(shard, 0) for shard in range(4)] == pytest.approx(
        [20_000, 0, 50_000, 10_000], rel=0.03
    )


def test_resharding_minimizes_key_movement(spark):
    keys_df = spark.range(50_000)
    moves_after_add = dict(
        collect_rows(
            find_shard_moves(keys_df, [1, 2, 1], [1, 2, 1, 1], "id")
            .groupBy("to_shard")
            .count()
        )
    )
    moves_after_remove = dict(
        collect_rows(
            find_shard_moves(keys_df, [1, 2, 1], [1, 0, 1], "id")
            .groupBy("from_shard")
            .count()
        )
    )
    assert moves_after_add == pytest.approx(
        {3: 10_000}, rel=0.03
    ) and moves_after_remove == pytest.approx({1: 25_000}, rel=0.03)


def test_slots_do_not_depend_on_partitioning(spark):
    assert_same_rows(
        *[
            assign_shards(spark.range(3000, numPartitions=num_partitions), [1, 3], "id")
            for num_partitions in (1, 7)
        ]
    )


def test_rows_are_colocated_by_source_and_shuffled_by_id(spark):
    df = spark.range(3000).withColumn("source", F.least("id", F.lit(9)))
    first_df, second_df = (
        assign_shards(df.repartition(num_partitions), [1, 1], "source", ["id"])
        for num_partitions in (2, 5)
    )
    assert_same_rows(first_df, second_df)
    assert_contiguous_slots(collect_rows(first_df.select("shard", "slot")))
    assert first_df.select("source", "shard").distinct().count() == 10


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [math.nan], [math.inf]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        rendezvous_shard(F.col("id"), weights)


def test_edge_case_rows(spark):
    docs_df = make_edge_case_docs_df(spark)
    result_df = assign_shards(
        docs_df.withColumns({"Shard": F.lit("old"), "slot": F.lit("old")}), [1, 1, 1]
    )
    assert result_df.dtypes == [*docs_df.dtypes, ("shard", "int"), ("slot", "bigint")]
    assert_same_rows(result_df.select("doc_id", "text"), EDGE_CASE_DOCS)
    assert_contiguous_slots(collect_rows(result_df.select("shard", "slot")))
    assert result_df.select("doc_id", "shard").distinct().count() == len(
        dict(EDGE_CASE_DOCS)
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), [1, 1]).isEmpty()
