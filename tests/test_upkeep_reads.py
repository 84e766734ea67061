"""Check that archive maintenance scans expired date partitions once and routes each reading to the correct tier."""

import math
from datetime import timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from fleetgauge.functions.times import DAY, HOUR, MAX_EPOCH
from fleetgauge.jobs import upkeep
from fleetgauge.sources.archive import read_archive
from fleetgauge.streaming.landing import start_raw_landing
from tests.building import START, at, body, make_table_df, make_reading, write_archive
from tests.comparing import assert_same_rows
from tests.test_live_upkeep import delete_obsolete


def test_fully_expired_date_partition_is_scanned_once(spark, rig):
    old = [make_reading("pump", -HOUR * hour) for hour in range(1, 51)]
    recent = [make_reading("pump", 0), make_reading("pump", HOUR)]
    upkeep.found_archive(
        spark, write_archive(rig.root / "data", old + recent), rig.output
    )
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        upkeep.keep_up(spark, rig.output, at(HOUR))
    scans = [
        {Path(path).parent.name for path in call.args[0]._df.inputFiles()}
        for call in write_spy.call_args_list
    ]
    assert [
        sum(f"date=2026-03-{day}" in scan for scan in scans) for day in (13, 14, 15)
    ] == [1, 1, 1]
    assert_same_rows(read_archive(spark, rig.output), recent[1:])
    assert_same_rows(
        upkeep.read_summaries(spark, rig.output).agg(F.sum("num_events")),
        [(len(old) + 1,)],
    )


@pytest.mark.parametrize("cut", [0, 5 * HOUR], ids=["at midnight", "within a date"])
def test_retention_cutoff_applies_to_compacted_and_landed_edge_cases(spark, rig, cut):
    expired = [
        *[("pump", cut - 1, 4)] * 2,
        ("pump", cut - 2, 10),
        (None, cut - 1, 1),
        ("fühler", -3 * DAY, 2),
    ]
    retained = [*[("pump", cut, 5)] * 2, (None, cut, 6), ("fühler", DAY, 7)]
    archived = [
        make_reading(*event)
        for event in [*expired, *retained, ("pump", None), ("pump", cut - 3, math.nan)]
    ]
    upkeep.found_archive(spark, write_archive(rig.root / "data", archived), rig.output)
    rig.send(*expired, *retained)
    rig.deliver([(1, 0, START, b"pump", body(0, timestamp=None))])
    rig.run(start_raw_landing)
    for _ in range(2):
        upkeep.keep_up(
            spark, rig.output, at(cut).astimezone(timezone(timedelta(hours=-8)))
        )
        delete_obsolete(spark, rig.output)
        assert_same_rows(
            read_archive(spark, rig.output),
            [make_reading(*event) for event in [*retained, ("pump", None)]] * 2,
        )
        hourly_df = upkeep.read_summaries(spark, rig.output)
        assert_same_rows(
            hourly_df.select(
                "device_id", "hour_start", "num_events", "avg_event_duration"
            ),
            [
                ("pump", at(cut - HOUR), 7, 6.0),
                (None, at(cut - HOUR), 2, 1.0),
                ("fühler", at(-3 * DAY), 2, 2.0),
            ],
        )


def test_reading_with_five_digit_year_does_not_expire(spark, rig):
    readings_path = str(rig.root / "readings")
    far_future = F.timestamp_seconds(F.lit(MAX_EPOCH + 1))
    make_table_df(spark, "device_readings", [make_reading("pump", 0)]).withColumn(
        "event_time", far_future
    ).write.parquet(readings_path)
    upkeep.found_archive(spark, readings_path, rig.output)
    upkeep.keep_up(spark, rig.output, START)
    assert (
        read_archive(spark, rig.output).count() == 1
        and upkeep.read_summaries(spark, rig.output).isEmpty()
    )
