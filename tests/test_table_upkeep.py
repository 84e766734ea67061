"""Check that table validation and rewrite jobs are safe to rerun and leave their input unchanged."""

import math
from pathlib import Path

import pytest
from fleetgauge.jobs.minute_table import (
    backfill_minutes,
    check_minute_table,
    repair_minutes,
)
from fleetgauge.jobs.topic import recover_damaged, recovered_table
from fleetgauge.operators.stored_windows import (
    REQUIRED_COLUMNS,
    MissingColumnsError,
    repair_windows,
)
from fleetgauge.operators.windows import with_flat_bounds
from fleetgauge.sources.archive import read_archive
from fleetgauge.sources.minute_table import read_minute_table
from tests.building import at, make_table_df, make_reading, write_archive
from tests.comparing import assert_same_rows

READINGS = [
    make_reading("pump", -10, 4),
    make_reading("pump", -10, 4),
    make_reading("pump", 5),
    make_reading(None, None),
]


@pytest.fixture
def archive(spark, tmp_path):
    path = write_archive(tmp_path / "data", READINGS)
    yield path
    assert_same_rows(read_archive(spark, path), READINGS)


def test_schema_check_reports_all_missing_columns_and_skips_preview(
    spark, tmp_path, capsys
):
    table_path = str(tmp_path / "table")
    spark.sql(
        "SELECT 'pump' AS device_id, 'noon' AS window_start, 1 AS NUM_EVENTS"
    ).write.parquet(table_path)
    with pytest.raises(
        MissingColumnsError, match="avg_temperature, avg_event_duration, num_events"
    ):
        check_minute_table(spark, table_path)
    stdout = capsys.readouterr().out
    assert "window_start: string" in stdout and "pump" not in stdout


@pytest.mark.parametrize("num_rows", [0, 12])
def test_schema_check_ignores_types_and_extra_columns_and_previews_ten_untruncated_rows(
    spark, tmp_path, capsys, num_rows
):
    table_path = str(tmp_path / "table")
    note = "long " * 20
    columns = [f"id AS {name}" for name in REQUIRED_COLUMNS]
    spark.range(num_rows).selectExpr(
        *columns, f"array('{note}') AS notes"
    ).write.parquet(table_path)
    expected = [
        *[(name, True, "bigint") for name in REQUIRED_COLUMNS],
        ("notes", False, "array"),
    ]
    assert_same_rows(check_minute_table(spark, table_path), expected)
    assert capsys.readouterr().out.count(note) == min(num_rows, 10)


def test_reads_minute_table_with_native_window_column(spark, tmp_path):
    table_path = str(tmp_path / "table")
    events_df = make_table_df(spark, "device_readings", [make_reading("pump", 5)])
    events_df.selectExpr(
        "device_id", "window(event_time, '1 minute')"
    ).write.partitionBy("device_id").parquet(table_path)
    assert_same_rows(
        read_minute_table(spark, table_path).select("device_id", "time_window.*"),
        [("pump", at(0), at(60))],
    )


def test_backfill_overwrites_only_affected_windows(spark, archive, tmp_path):
    output = str(tmp_path / "minutes")
    backfill_minutes(
        spark,
        write_archive(
            tmp_path / "older", [make_reading("fan", 5), make_reading("pump", -20)]
        ),
        output,
    )
    backfill_minutes(spark, archive, output)
    expected = [
        ("fan", "2026-03-16 00_00", 1),
        ("pump", "2026-03-15 23_59", 2),
        ("pump", "2026-03-16 00_00", 1),
    ]
    assert_same_rows(
        read_minute_table(spark, output).select(
            "device_id", "window_start", "num_events"
        ),
        expected,
    )


def test_repair_quarantines_invalid_rows_and_writes_clean_output(
    spark, awkward_dir, tmp_path
):
    source = f"{awkward_dir}/stored_windows.parquet"
    output = str(tmp_path / "new")
    quarantine = str(tmp_path / "bad")
    repair_minutes(spark, source, output, quarantine)
    repaired_df = read_minute_table(spark, output)
    assert (
        with_flat_bounds(repair_windows(repaired_df))
        .exceptAll(with_flat_bounds(repaired_df))
        .isEmpty()
    )
    assert read_minute_table(spark, quarantine).count() == 9
    with pytest.raises(FileExistsError):
        repair_minutes(spark, source, output, quarantine)


def test_rerunning_recovery_creates_no_duplicates(spark, rig):
    for second in (1, 2):
        rig.send(("pump", second, "7.5"))
        recover_damaged(spark, rig.topic, rig.output)
    assert_same_rows(
        recovered_table(rig.output).read(spark).select("event_time"),
        [(at(1),), (at(2),)],
    )
