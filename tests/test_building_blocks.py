"""Test skew-resistant operators against plain Python on random data where one key holds most rows."""

import random
from itertools import accumulate, groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators.joins import join_summaries
from fleetgauge.operators.percentiles import (
    by_measure,
    by_micros,
    percentile,
    rank_for_percentiles,
    total,
    value_counts,
)
from fleetgauge.operators.sequences import (
    Ordering,
    merge_runs,
    with_next_value,
    with_running_max,
    with_running_sums,
)
from tests.building import make_df
from tests.comparing import assert_same_rows, nearest_rank_percentile, collect_rows


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    """Return time-ordered (time, value) pairs per key, with runs of repeated values and some nulls."""
    rng, value, points = random.Random(3), 0, {}
    for key, size in (("hot", 400), ("sparse", 25), ("single", 1)):
        points[key] = []
        for time in sorted(rng.sample(range(-300, 300), size)):
            value = rng.choices([value, None, -1, 2, 5], [20, 1, 1, 1, 1])[0]
            points[key].append((time, value))
    return points


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [(key, *point) for key, key_points in series.items() for point in key_points]
    return make_df(spark, "key string, time bigint, value bigint", rows).repartition(5)


@pytest.fixture(params=[(), (3,), (1, 5)], ids=["whole", "one level", "two levels"])
def ordering(request, spark) -> Ordering:
    return Ordering(
        ["key"], ["time"], [F.shiftright("time", bits) for bits in request.param]
    )


def test_next_value_crosses_chunk_boundaries(points, series, ordering):
    expected = [
        (key, *point, next_point[1])
        for key, key_points in series.items()
        for point, next_point in zip_longest(
            key_points, key_points[1:], fillvalue=(None, None)
        )
    ]
    assert_same_rows(with_next_value(points, ordering, "value", "next"), expected)


def test_runs_are_merged_across_chunks_before_filtering(points, series, ordering):
    runs = [
        (key, list(run))
        for key, key_points in series.items()
        for _, run in groupby(key_points, lambda point: point[1])
    ]
    merged_df = merge_runs(
        points.withColumn("size", F.lit(1).cast("bigint")),
        ordering,
        lambda previous: F.col("value").eqNullSafe(previous("value")),
        {"time": F.min, "value": F.max, "size": F.sum},
        where=F.col("size") >= 4,
    )
    assert_same_rows(
        merged_df, [(key, *run[0], len(run)) for key, run in runs if len(run) >= 4]
    )


def test_running_sums_carry_across_chunks(points, series, ordering):
    expected = []
    for key, key_points in series.items():
        sums = list(accumulate((value or 0 for _, value in key_points), initial=0))
        expected += [
            (key, time, prefix_sum, sums[-1])
            for (time, _), prefix_sum in zip(key_points, sums)
        ]
    result_df = with_running_sums(points.fillna(0), ordering, "value")
    assert_same_rows(
        result_df.select("key", "time", "value_before", "value_total"), expected
    )


def test_running_max_includes_filtered_out_chunks(points, series, ordering):
    expected = [
        (
            key,
            time,
            max(
                (value for _, value in key_points[:index] if value is not None),
                default=None,
            ),
        )
        for key, key_points in series.items()
        for index, (time, _) in enumerate(key_points)
        if time % 37 == 0
    ]
    flagged_df = points.withColumn("wanted", F.col("time") % 37 == 0)
    result_df = with_running_max(
        flagged_df, ordering, "value", "wanted", where=F.col("wanted")
    )
    assert_same_rows(result_df.select("key", "time", "value_before"), expected)


@pytest.mark.parametrize(
    ("kind", "order_of"), [("double", by_measure), ("bigint", by_micros)]
)
def test_percentiles_are_exact_across_magnitudes(shuffling_spark, kind, order_of):
    rng = random.Random(5)
    percents = (0, 1, 50, 95, 99, 100)
    convert = float if kind == "double" else int
    groups = {
        size: [
            convert(rng.choice([-1, 0, 1, 1]) * 10 ** rng.uniform(-15, 15))
            for _ in range(size)
        ]
        for size in (1, 2, 20, 100, 101, 1500)
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    counts_df = value_counts(
        make_df(shuffling_spark, f"key bigint, value {kind}", rows), ["key"], "value"
    )
    result_df = rank_for_percentiles(
        counts_df, order_of(["key"], "value"), percents
    ).agg(total(), *[percentile("value", percent) for percent in percents])
    expected = [
        (key, key, *[nearest_rank_percentile(values, percent) for percent in percents])
        for key, values in groups.items()
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("num_partitions", "identity"), [(32, []), (2, ["id"])])
def test_join_splits_hot_key_across_tasks_without_losing_rows(
    shuffling_spark, num_partitions, identity
):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # With two partitions, the filter leaves all rows in the first one.
    df = shuffling_spark.range(0, 24_000, 1, num_partitions).filter("id < 12000")
    df = df.selectExpr("id", "greatest(id % 100 - 59, 0) AS key")
    counts_df = df.groupBy("key").agg(F.count("*").alias("num_rows"))
    joined_df = join_summaries(
        df, counts_df, ["key"], min_rows_per_slice=500, identity=identity
    )
    partition_counts = collect_rows(
        joined_df.groupBy("key", "num_rows", F.spark_partition_id()).count()
    )
    assert sum(count for *_, count in partition_counts) == 12_000
    hot_key_counts = [
        count
        for key, num_rows, _, count in partition_counts
        if key == 0 and num_rows == 7200
    ]
    assert sum(hot_key_counts) == 7200 and max(hot_key_counts) < 3600


@pytest.mark.usefixtures("side_by_side")
@pytest.mark.parametrize(
    "nesting",
    ["text", "struct(text)", "array(null, struct(array(text)))", "map(1, text)"],
)
def test_summary_broadcast_size_check_includes_nested_data(spark, nesting):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = spark.range(0, 100, 1, 2).selectExpr("id", "id % 50 AS key")
    for length, should_broadcast in ((10, True), (1000, False)):
        text_df = spark.range(0, 50, 1, 2).selectExpr(
            "id AS key", f"repeat('x', {length}) AS text"
        )
        summaries_df = text_df.selectExpr(
            "key", "2 AS num_rows", f"if(key > 0, {nesting}, null) AS held"
        )
        joined_df = join_summaries(df, summaries_df, ["key"])
        assert (
            "SortMergeJoin"
            not in joined_df._jdf.queryExecution().executedPlan().toString()
        ) == should_broadcast
        assert joined_df.count() == 100
