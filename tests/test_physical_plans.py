"""Check physical plan properties that do not affect results but determine the cost on a large archive."""

import re

import pytest
from pyspark.sql import DataFrame

from fleetgauge.operators.trimming import compute_trimmed_percentile
from fleetgauge.plans.catalog import discover_queries
from fleetgauge.sources.archive import read_archive
from fleetgauge.streaming.landing import start_raw_landing

QUERIES = discover_queries()


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Return a function that captures a DataFrame's executed plan, preceded by any intermediate checkpoint plans."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )

    def get_executed_plan(df: DataFrame) -> str:
        df.toArrow()
        df.explain()
        # Adaptive query execution prints the initial plan below the final plan.
        return re.split(
            r"^\+- == Initial Plan ==", capsys.readouterr().out, flags=re.MULTILINE
        )[0]

    return get_executed_plan


def test_filters_do_not_reparse_message_body(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["accepted_events"](spark, awkward_dir))
    assert plan.count("from_json(StructField(timestamp") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "num_tables"),
    [
        ("device_clock_skew", 1),
        ("status_transition_times", 1),
        ("daily_exact_percentiles", 1),
        ("duration_distribution_drift", 1),
        ("consumer_lag_history", 2),
    ],
)
def test_chunk_levels_share_one_scan_without_broadcasts(
    spark, awkward_dir, plan_of, name, num_tables
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert plan.count("FileScan") == num_tables
    assert not re.search("CartesianProduct|Broadcast|SinglePartition|EvalPython", plan)


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("partition_health_report", "msg_value"),
        ("landing_latency_percentiles", "msg_value"),
        ("reporting_gaps", "status"),
        ("daily_duration_histogram", "device_id"),
    ],
)
def test_unused_columns_are_pruned(spark, awkward_dir, plan_of, name, unread):
    scans = re.findall(
        r"FileScan parquet \[.*?\]", plan_of(QUERIES[name](spark, awkward_dir))
    )
    assert scans and not any(unread in scan for scan in scans)


def test_daily_stats_are_broadcast_only_within_threshold(
    spark, shuffling_spark, awkward_dir, plan_of
):
    broadcast_plan = plan_of(QUERIES["trimmed_readings"](spark, awkward_dir))
    assert (
        "BroadcastHashJoin" in broadcast_plan and "SortMergeJoin" not in broadcast_plan
    )
    assert "hashpartitioning" not in broadcast_plan.split("== Physical Plan ==")[-1]
    assert re.search(
        r"SortMergeJoin \[.*_slice",
        plan_of(QUERIES["trimmed_readings"](shuffling_spark, awkward_dir)),
    )


def test_device_filter_prunes_partitions(spark, rig, plan_of):
    rig.send(("pump", 0), ("fan", 0))
    rig.run(start_raw_landing)
    assert re.search(
        r"PartitionFilters: \[[^\]]*pump",
        plan_of(read_archive(spark, rig.output, ["pump"])),
    )


def test_daily_report_scans_archive_twice(spark, awkward_dir, plan_of):
    report_df = compute_trimmed_percentile(
        read_archive(spark, f"{awkward_dir}/device_readings.parquet")
    )
    assert plan_of(report_df).count("FileScan") == 2
