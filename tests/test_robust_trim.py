"""Check that the robust daily percentile is exact, shuffles normal days once and splits skewed days across tasks."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import robust_trims, shares
from fleetgauge.sources.archive import read_archive
from tests.building import START, at, make_table_df, make_reading, write_archive
from tests.comparing import assert_same_rows, nearest_rank_percentile, collect_rows

MIN_EVENTS = 4


def day(device: str | None, durations: list[float]) -> list[tuple]:
    return [
        make_reading(device, second, duration)
        for second, duration in enumerate(durations)
    ]


def compute_expected_stats(device: str, durations: list[float]) -> tuple:
    finite = [float(duration) for duration in durations if math.isfinite(duration)]
    median = nearest_rank_percentile(finite, 50)
    mad = nearest_rank_percentile([abs(duration - median) for duration in finite], 50)
    inliers = [
        duration
        for duration in finite
        if abs(duration - median) <= mad * robust_trims.MAD_LIMIT
    ]
    return (
        device,
        START.date(),
        len(finite),
        median,
        mad,
        len(inliers),
        nearest_rank_percentile(inliers, 95),
    )


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
@pytest.mark.parametrize(
    "busy_day_rows", [0, 50, 1000], ids=["all busy", "some busy", "none busy"]
)
def test_edge_case_results_are_independent_of_skew_threshold(
    request, monkeypatch, session, busy_day_rows
):
    monkeypatch.setattr(robust_trims, "BUSY_DAY_ROWS", busy_day_rows)
    rng = random.Random(7)
    outliers = [-4096.0, 8192.0, math.nan, math.inf, -math.inf]
    durations_by_device = {
        f"pump-{size}": [rng.randint(-40, 160) / 8 for _ in range(size)] + outliers
        for size in (1, 2, 21, 400)
    }
    durations_by_device |= {"zeros": [-0.0] * 6 + [0.0, 1.0], "": [3.0] * 60}
    rows = [
        row
        for device, durations in durations_by_device.items()
        for row in day(device, durations)
    ]
    rows += [
        *day("twice", [1, 2, 3, 4, 50]) * 2,
        *day("thin", [1, 2, 3, 4]) * 20,
        *day("no number", [math.nan] * 9),
    ]
    rows += [
        *day(None, [1.0] * 9),
        make_reading("pump-21", None),
        ("pump-21", at(1), None, 25.0, "ok"),
    ]
    rows += [("no status", at(second), 1.0, 25.0, None) for second in range(9)]

    result_df = robust_trims.compute_robust_p95(
        make_table_df(request.getfixturevalue(session), "device_readings", rows),
        MIN_EVENTS,
    )
    assert_same_rows(
        result_df,
        [
            compute_expected_stats(*group)
            for group in [*durations_by_device.items(), ("twice", [1, 2, 3, 4, 50] * 2)]
        ],
    )
    zeros_row = next(row for row in result_df.collect() if row.device_id == "zeros")
    assert (
        math.copysign(1, zeros_row.median_duration)
        == math.copysign(1, zeros_row.event_duration_p95)
        == 1
    )


def test_normal_days_are_ranked_after_one_shuffle_sized_by_row_count(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shares, "ROWS_PER_SHARE", 4)
    durations = list(range(75))
    readings_df = read_archive(
        shuffling_spark,
        write_archive(tmp_path, day("pump", durations) + day("fan", durations)),
    )
    result_df = robust_trims.compute_robust_p95(readings_df, MIN_EVENTS)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        result_df,
        [
            compute_expected_stats("pump", durations),
            compute_expected_stats("fan", durations),
        ],
    )
    assert plan.count("FileScan") == 1
    [shuffle] = re.findall(
        r"\bExchange .*", plan[plan.index("Window") : plan.index("FileScan")]
    )
    assert f", {max(150, shuffling_spark.sparkContext.defaultParallelism)})" in shuffle


@pytest.mark.parametrize(
    ("session", "whole"), [("spark", ["pump"]), ("shuffling_spark", ["pump", "thin"])]
)
def test_skewed_day_is_never_sent_to_single_task_even_if_ineligible(
    request, monkeypatch, session, whole
):
    original_value_counts = robust_trims.value_counts
    devices = {}

    def value_counts_spy(df, *args, whole_groups=False):
        [(devices[whole_groups],)] = collect_rows(
            df.agg(F.sort_array(F.collect_set("device_id")))
        )
        return original_value_counts(df, *args, whole_groups=whole_groups)

    monkeypatch.setattr(robust_trims, "BUSY_DAY_ROWS", 50)
    monkeypatch.setattr(robust_trims, "value_counts", value_counts_spy)
    rows = [
        *day("pump", list(range(50))),
        *day("busy", list(range(51))),
        *day("retried", [1]) * 51,
        *day("thin", [1]),
    ]
    robust_trims.compute_robust_p95(
        make_table_df(request.getfixturevalue(session), "device_readings", rows),
        MIN_EVENTS,
    )
    assert (list(devices[True]), list(devices[False])) == (whole, ["busy"])
