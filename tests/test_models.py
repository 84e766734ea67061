"""Validate models against brute-force references, synthetic data with known patterns and held-out data."""

import math
import random
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pytest

from fleetgauge.models.clusters import FEATURES, cluster_devices
from fleetgauge.models.control_chart import compute_control_chart
from fleetgauge.models.error_risk import predict_next_minute_risk
from fleetgauge.models.forecast import compute_hourly_forecast
from fleetgauge.models.incidents import discover_incidents
from fleetgauge.models.mixture import fit_duration_mixtures
from fleetgauge.plans.catalog import load_sql_definitions
from fleetgauge.plans.models import queries
from tests.building import START, at, body, make_table_df, make_df, make_reading
from tests.comparing import (
    assert_same_rows,
    nearest_rank_percentile,
    collect_rows,
    fetch_sql_rows,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def binary_segmentation(points: list[tuple]) -> list[list[tuple]]:
    """Split (hour, level) points by binary segmentation, evaluating every candidate split."""

    def cost(segment: list[tuple]) -> float:
        return len(segment) * np.var([level for _, level in segment])

    gains = {
        split: cost(points) - cost(points[:split]) - cost(points[split:])
        for split in range(3, len(points) - 2)
    }
    best = max(gains, key=gains.get, default=None)
    return (
        [points]
        if best is None or gains[best] <= 8
        else binary_segmentation(points[:best]) + binary_segmentation(points[best:])
    )


def test_change_points_match_brute_force(spark, data_dir):
    hourly_sql = """SELECT device_id, date_trunc('hour', event_time), list(event_duration) FROM device_readings
               WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(event_duration)
               GROUP BY ALL HAVING count(*) >= 10 ORDER BY 2"""
    series = defaultdict(list)
    for device, hour, durations in fetch_sql_rows(data_dir, hourly_sql):
        series[device].append((hour, nearest_rank_percentile(durations, 50)))
    expected = [
        (
            device,
            segment_id,
            segment[0][0],
            segment[-1][0],
            len(segment),
            sum(level for _, level in segment) / len(segment),
        )
        for device, points in series.items()
        for segment_id, segment in enumerate(binary_segmentation(points), start=1)
    ]
    assert_same_rows(queries.duration_change_points(spark, data_dir), expected)


def test_devices_are_assigned_to_nearest_centroid(spark, data_dir):
    profiles_sql = """SELECT device_id, avg(temperature), stddev(temperature), avg(event_duration), stddev(event_duration)
                  FROM device_readings WHERE device_id IS NOT NULL AND isfinite(temperature + 0 * event_duration)
                  GROUP BY ALL HAVING count(*) > 200"""
    devices = collect_rows(queries.device_behaviour_clusters(spark, data_dir))
    assert_same_rows(
        [row[:-1] for row in devices], fetch_sql_rows(data_dir, profiles_sql)
    )
    if devices:
        features = np.array([row[1:-1] for row in devices])
        clusters = np.array([row[-1] for row in devices])
        assert set(clusters) == {0, 1, 2, 3}
        points = (features - features.mean(axis=0)) / features.std(axis=0)
        distances = [
            np.linalg.norm(points - points[clusters == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
        assert (np.argmin(distances, axis=0) == clusters).all()


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    schema = "device_id string, " + ", ".join(f"{name} double" for name in FEATURES)
    profiles = [
        (device, level, 1.0, 1.0, 1.0)
        for device, level in (("a", 5.0), ("b", 7.0), ("c", 5.0))
    ]
    result_df = cluster_devices(make_df(spark, schema, profiles))
    assert_same_rows(
        result_df.select("device_id", "cluster"), [("a", 0), ("b", 1), ("c", 0)]
    )


def test_clustering_raises_when_not_converged(spark):
    features = [f"rand({100 * index}) AS {name}" for index, name in enumerate(FEATURES)]
    profiles_df = spark.range(2000).selectExpr("string(id) AS device_id", *features)
    with pytest.raises(RuntimeError, match="did not settle"):
        cluster_devices(profiles_df, max_iterations=1, max_attempts=2)


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_control_chart_matches_expected_values_across_arrow_batches(spark, batch_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    expected = [
        ("fan", at(0), 20.0, 20.0, 0.0, False),
        ("fan", at(60), 25.5, 20.55, 5.0, False),
        ("fan", at(600), 21.55, 20.65, 5.5, True),
        ("fan", at(660), 10.65, 19.65, 0.0, False),
        ("fan", at(720), 21.65, 19.85, 1.5, False),
        ("pump", at(0), 40.0, 40.0, 0.0, False),
        ("valve", at(0), 50.0, 50.0, 0.0, False),
    ]
    series_df = make_df(
        spark,
        "device_id string, start_time timestamp, avg_temperature double",
        expected[::-1],
    )
    assert_same_rows(compute_control_chart(series_df), expected)


def mean_log_density(
    values: np.ndarray, *components: tuple[float, float, float]
) -> float:
    """Return the mean log density under a Gaussian mixture of (weight, mean, stddev) components."""
    terms = [
        math.log(weight / stddev / math.sqrt(math.tau))
        - ((values - mean) / stddev) ** 2 / 2
        for weight, mean, stddev in components
    ]
    return np.logaddexp.reduce(terms).mean()


def test_mixture_likelihood_is_at_least_that_of_baseline_fits(spark, data_dir):
    trimmed_sql = f"SELECT device_id, list(event_duration) FROM ({load_sql_definitions()['trimmed_readings']}) GROUP BY ALL"
    durations = {
        device: np.array(values)
        for device, values in fetch_sql_rows(data_dir, trimmed_sql)
    }
    fits = collect_rows(queries.duration_mixture_modes(spark, data_dir))
    assert_same_rows(
        [fit[:2] for fit in fits],
        [(device, len(values)) for device, values in durations.items()],
    )
    for (
        device,
        num_events,
        fast_mean,
        fast_stddev,
        slow_mean,
        slow_stddev,
        slow_weight,
        log_likelihood,
    ) in fits:
        values = durations[device]
        assert (
            fast_mean <= slow_mean
            and min(fast_stddev, slow_stddev) >= 0.1
            and 0 < slow_weight < 1
        )
        components = (1 - slow_weight, fast_mean, fast_stddev), (
            slow_weight,
            slow_mean,
            slow_stddev,
        )
        assert log_likelihood == pytest.approx(mean_log_density(values, *components))
        for groups in (
            [values],
            [values[values <= values.mean()], values[values > values.mean()]],
        ):
            baseline = [
                (len(group) / num_events, group.mean(), max(group.std(), 0.1))
                for group in groups
                if len(group)
            ]
            assert log_likelihood >= mean_log_density(values, *baseline) - 1e-9


def test_mixture_recovers_known_components(spark):
    rng = random.Random(2)
    rows = [
        make_reading("pump", 0, rng.gauss(*((17, 2) if step % 5 == 0 else (8, 1))))
        for step in range(4000)
    ]
    [fit] = collect_rows(
        fit_duration_mixtures(make_table_df(spark, "device_readings", rows))
    )
    assert fit[2:7] == pytest.approx((8, 1, 17, 2, 0.2), rel=0.05)


def area_under_roc(labels: list[bool], scores: list[float]) -> float:
    positive = np.compress(labels, scores)
    negative = np.compress(np.logical_not(labels), scores)
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def test_risk_prediction_does_not_leak_future_events(spark):
    rng = random.Random(4)
    history = [
        make_reading("pump", second, status=rng.choice(["ok", "ok", "error"]))
        for second in range(-6000, 60, 30)
    ]

    def score_first_example(next_status: str) -> tuple:
        events_df = make_table_df(
            spark,
            "device_readings",
            [*history, make_reading("pump", 60, status=next_status)],
        )
        [(_, _, label, risk)] = collect_rows(predict_next_minute_risk(events_df, START))
        return label, risk

    label, risk = score_first_example("error")
    assert label and score_first_example("ok") == (False, pytest.approx(risk))


def test_forecast_covers_known_devices_and_beats_mean_baseline(
    spark, data_dir, sample_dir
):
    hourly_sql = """SELECT device_id, date_trunc('hour', event_time), avg(temperature) FROM device_readings
               WHERE device_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(temperature) GROUP BY ALL"""
    means = {
        (device, hour): mean
        for device, hour, mean in fetch_sql_rows(data_dir, hourly_sql)
    }
    origin = queries.FORECAST_ORIGIN.replace(tzinfo=None)
    training = defaultdict(list)
    for (device, hour), mean in means.items():
        if hour < origin:
            training[device].append(mean)
    forecast_keys = [
        (device, origin + timedelta(hours=step))
        for device in training
        for step in range(72)
    ]
    rows = collect_rows(queries.hourly_temperature_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*key, means.get(key)) for key in forecast_keys]
    )
    assert all(math.isfinite(forecast) for *_, forecast in rows)
    if data_dir == sample_dir:
        observed = [
            (actual, forecast, np.mean(training[device]))
            for device, _, actual, forecast in rows
            if actual
        ]
        actual, forecast, baseline = np.array(observed).T
        assert np.abs(actual - forecast).mean() < np.abs(actual - baseline).mean()


def test_forecast_captures_daily_seasonality_and_ignores_future_data(spark):
    def temperature_at(hour: int) -> float:
        return 25 + 2 * math.sin(hour * math.tau / 24)

    rows = [
        make_reading("pump", hour * 3600, temperature=temperature_at(hour))
        for hour in range(-240, 0)
    ] * 3
    rows += [
        make_reading("new", -24 * 3600, temperature=21),
        make_reading("pump", 0, temperature=85),
        make_reading("unknown", 5),
    ]
    forecasts = collect_rows(
        compute_hourly_forecast(
            make_table_df(spark, "device_readings", rows), START, num_hours=24
        )
    )
    assert len(forecasts) == 48
    for device, hour, _, forecast in forecasts:
        assert forecast == pytest.approx(
            temperature_at(hour.hour) - 4 * (device == "new"), abs=0.1
        )


def generate_fleet_events(with_incidents: bool) -> Iterator[tuple]:
    """Yield messages from 30 devices every five minutes for 12 hours, with a 1% background error rate."""
    rng = random.Random(6)
    for second in range(0, 12 * 3600, 300):
        for device in range(30):
            hour = second // 3600 if with_incidents and device < 12 else None
            status = "error" if hour == 2 or rng.random() < 0.01 else "ok"
            payload = body(
                second + 420 * (hour == 5),
                temperature=35 if hour == 2 else 25,
                status=status,
            )
            if hour != 8:
                yield device, second, at(second), f"device_{device}".encode(), payload


@pytest.mark.parametrize("with_incidents", [True, False])
def test_detects_exactly_the_injected_incidents(spark, with_incidents):
    devices = [f"device_{index}" for index in range(30)]
    history_seconds = range(-6000, 0, 300)
    archive = [
        make_reading(device, second) for device in devices for second in history_seconds
    ]
    archive += [
        make_reading(device, 60 - START.timestamp())
        for device in devices[: 12 * with_incidents]
    ]
    replays = [
        (99, 0, at(10 * 3600), device.encode(), body(second))
        for device in devices
        for second in history_seconds
    ]
    messages_df = make_table_df(
        spark, "device_messages", [*generate_fleet_events(with_incidents), *replays]
    )
    incidents_df = discover_incidents(
        messages_df, make_table_df(spark, "device_readings", archive)
    )
    injected_incidents = [
        (
            at(2 * 3600),
            at(3 * 3600),
            "errors,overheating",
            "failures caused by heat",
            12,
        ),
        (at(5 * 3600), at(6 * 3600), "clock_ahead", "faulty time source", 12),
        (at(8 * 3600 - 300), at(9 * 3600), "silence", "network or power outage", 12),
        (None, None, "clock_reset", "restarts without a time source", 12),
    ]
    summary_df = incidents_df.select(
        "started_at", "ended_at", "symptoms", "likely_cause", "num_devices"
    )
    assert_same_rows(summary_df, injected_incidents if with_incidents else [])


def test_detects_clock_jump_and_ignores_replays_in_larger_fleet(spark, sample_dir):
    rows = collect_rows(
        queries.fleet_incident_discovery(
            spark, str(Path(sample_dir).with_name("sf0.1"))
        )
    )
    incidents = sorted(row[:3] for row in rows if row[0] is not None)
    [(started_at, ended_at, _)] = [
        incident for incident in incidents if "clock" in incident[2]
    ]
    assert (
        started_at
        <= datetime(2026, 3, 16, 14)
        <= ended_at
        <= started_at + timedelta(hours=1)
    )
    assert all(
        earlier[1] < later[0] for earlier, later in zip(incidents, incidents[1:])
    )


def test_every_incident_affects_multiple_devices_and_has_a_cause(spark, data_dir):
    incidents = queries.fleet_incident_discovery(spark, data_dir).collect()
    assert all(
        incident.num_devices >= 3 and incident.likely_cause for incident in incidents
    )
