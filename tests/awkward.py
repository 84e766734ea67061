"""Test tables covering the jobs' boundary conditions. All ids and bodies, including corrupt ones, are synthetic."""

import math
import random
from collections.abc import Iterator

from tests.building import START, at, body, make_reading

SECONDS_PER_DAY = 86400
EPOCH_OFFSET_SECONDS = -START.timestamp()

EDGE_CASE_IDS = [
    "007",
    " padded ",
    "Pump",
    "fühler",
    "a/b=c:%41",
    'quote"and,comma\\',
    "two\nlines",
    "two\r\nlines\r",
    "#hash",
    "..",
    "glob*[1]{x}",
    "nul\0byte",
    "x" * 300,
    "=" * 90,
    "__HIVE_DEFAULT_PARTITION__",
    "device_id_1\n",
]

EDGE_CASE_BODIES = [
    None,
    b"",
    b" ",
    b"null",
    b"{}",
    b"plain text",
    b"\xff\x8b\x08",
    body(5)[:-9],
    b"[" + body(5) + b"]",
    b'{"status": "ok", "temperature": {"c": [1, nul]}, "event_duration": 1}',
    body(5, temperature="25.5", duration="-3"),
    body(5, temperature="25,5"),
    body(5, temperature="25.5\n"),
    body(5, temperature="+INF"),
    body(5, temperature="+Infinity"),
    body(5, temperature="NaN", duration="-Infinity"),
    body(5, temperature=1e60, duration=-1e60),
    body(5, temperature={"temperature": 3}),
    body(5, duration=[1, 2]),
    body(5, duration=True),
    body(5, status=None),
    body(5, status=7),
    body(5, status={"code": [1, "a"]}),
    body(5, status="ERROR"),
    body(5, status="  eRRor "),
    body(5, status="error\t"),
    body(5, status=""),
    body(5, status='say "hi" \\'),
    body(5, timestamp=None),
    body(5, timestamp="NaN"),
    body(5, timestamp="1773619200"),
    body(5, timestamp=-1.5),
    body(5, timestamp=-0.5),
    body(5, timestamp=59),
    body(5, timestamp=-62135596800),
    body(5, timestamp=-62135596801),
    body(5, timestamp=1e30),
    body(5, timestamp=1773619200999),
    body(5, timestamp=253402300800000),
    body(5, timestamp="2026-03-16T01:02:03.999+01:00"),
    body(5, timestamp="2026-03-16T01:02:03Z", status="error"),
    body(5, timestamp="2026-02-30T01:02:03Z"),
    body(5, timestamp="2026-03-16 01:02:03Z"),
    body(5, timestamp="2026-03-16T01:02:03", temperature="20"),
    body(5, Temperature=1, **{'odd "name"': "a", "": 1, "mismatch": "x"}),
    body(5)[:-1] + b', "temperature": "25.0"}',
    body(5, temperature="x")[:-1] + b', "temperature": 21, "status": "warning"}',
    body(5)[:-1] + b', "extra": {"twice": 1, "twice": 2}}',
]


def generate_tables() -> dict[str, list[tuple]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(7)
    messages = _generate_messages(rng)
    return {
        "device_messages": messages,
        "device_readings": list(_generate_readings(rng)),
        "stored_windows": list(_generate_windows(rng)),
        "consumer_batches": list(_generate_batches(rng, messages)),
        "event_contract": _generate_contract_rules(),
    }


def _generate_messages(rng: random.Random) -> list[tuple]:
    next_offset = {0: 0, 1: 2**40, 2: 61, 9: 5}
    rows = []
    for second, device, payload in sorted(
        _generate_traffic(rng), key=lambda event: event[0] + rng.uniform(-40, 40)
    ):
        partition = rng.randrange(3) if device else 9
        rows.append(
            (
                partition,
                next_offset[partition],
                at(second),
                device and device.encode(),
                payload,
            )
        )
        next_offset[partition] += rng.choices([1, 2, 64, 2**33], [300, 6, 2, 1])[0]
    return rows


def _generate_traffic(rng: random.Random) -> Iterator[tuple]:
    """Yield (broker time in seconds, device, payload). Bursts span midnight and both restarts of a staged replay."""
    statuses = ["ok", "warning", "error", "maintenance"]
    for device, burst_size in (("pump", 300), ("valve", 150), ("fan", 60)):
        for second in (-900, 6 * 3600 - 900, 14 * 3600 - 900):
            status = "ok"
            for _ in range(burst_size):
                second += rng.choices(
                    [0, 1, 7, 120, 121, 300, 301, 600, 601],
                    [30, 80, 80, 1, 1, 1, 1, 1, 1],
                )[0]
                status = rng.choices([status, *statuses], [12, 3, 2, 1, 0.3])[0]
                payload = body(
                    second,
                    rng.randrange(600, 1400) / 100,
                    rng.randrange(200, 320) / 10,
                    status,
                )
                delay = rng.choices(
                    [0, 0.25, 59, 200, 9 * 3600, -420], [60, 30, 4, 3, 2, 0.3]
                )[0]
                yield second + delay, device, payload
                if rng.random() < 0.05:
                    yield second + rng.choice([0, 3, 30000]), device, payload
    for index in range(400):
        yield 3000 + index / 7, "stuck clock", body(3000, status=rng.choice(statuses))
        yield 4000, "retry storm", body(4000, status="warning")
    yield 4200, "retry storm", body(4120, status="error")
    yield 3900, "retry storm", body(4000, status="error")
    for index, device in enumerate([*EDGE_CASE_IDS, None, ""] * 3):
        yield 21630 + (index - 20) * 31, device, body(
            21630 + (index - 20) * 31, 5 + index
        )
    for index, payload in enumerate(EDGE_CASE_BODIES):
        yield index, "odd bodies", payload


def _generate_readings(rng: random.Random) -> Iterator[tuple]:
    def make_daily_readings(
        device: str | None, days_ago: int, durations: list[float], step: float = 13
    ) -> list[tuple]:
        return [
            make_reading(
                device,
                index * step - days_ago * SECONDS_PER_DAY,
                duration,
                rng.randrange(2000, 3150) / 100,
            )
            for index, duration in enumerate(durations)
        ]

    def sample_normal(size: int, mean: float = 10) -> list[float]:
        return [int(rng.gauss(mean, 2) * 100) / 100 for _ in range(size)]

    for days_ago in (12, 11, 10, 6, 5, 4, 2):
        yield from make_daily_readings(
            "pump",
            days_ago,
            sample_normal(450, 10 if days_ago > 8 else 16) + [90, -40, 0],
            step=41,
        )
    for device in (*EDGE_CASE_IDS, "", None):
        yield from make_daily_readings(device, 8, sample_normal(205))
    for num_distinct in (100, 101, 200, 201, 400, 401):
        yield from 2 * make_daily_readings(
            f"device_id_{num_distinct}", 7, sample_normal(num_distinct)
        )
    yield from make_daily_readings("constant", 5, [7.3] * 333)
    yield from make_daily_readings("constant but one", 5, [7.3] * 333 + [8])
    yield from make_daily_readings("spoilt", 5, sample_normal(250) + [math.nan])
    yield from make_daily_readings("spoilt", 4, sample_normal(250) + [math.inf])
    yield from make_daily_readings(
        "spoilt", 3, sample_normal(250) + [math.inf, -math.inf]
    )
    yield from make_daily_readings("spoilt", 2, [math.nan] * 210)
    yield from make_daily_readings("spoilt", 1, [math.inf])
    yield from make_daily_readings(
        "spiky",
        5,
        sample_normal(300, 0)
        + [10.0**power for power in range(2, 30, 2)]
        + [1e-30, -1e-30],
    )
    yield from make_daily_readings(
        "two modes", 5, sample_normal(300, 8) + sample_normal(120, 19)
    )
    yield from 700 * [make_reading("retry storm", 0)]
    yield from (
        make_reading("steady", index * 700, index % 9, 21.5) for index in range(260)
    )
    yield make_reading("steady", 700 * 19, temperature=math.nan)
    yield from (
        make_reading("flicker", index * 290.5, temperature=31 + index // 20 % 2)
        for index in range(-70, 70)
    )
    yield make_reading("flicker", 25 * 290.5, temperature=30)
    for second in (
        3540,
        3599.999999,
        3600,
        3900,
        4201,
        4801,
        5401.000001,
        EPOCH_OFFSET_SECONDS - 0.5,
        EPOCH_OFFSET_SECONDS - 90,
        None,
        3e8,
    ):
        yield make_reading("edges", second, -0.5, 30.01, "ERROR")
    yield from (
        make_reading("edges", 4000, 60, 30),
        make_reading("edges", 4100, 59.99, math.inf),
        make_reading(None, None),
    )
    yield from (
        make_reading("retry storm", 4000, status="warning"),
        make_reading("odd bodies", 5, -math.inf, math.nan),
    )
    yield make_reading("odd bodies", None)


def _generate_windows(rng: random.Random) -> Iterator[tuple]:
    def make_window(
        device,
        second,
        temperature=25.0,
        duration=10.0,
        num_events=3,
        length=60,
        label_shift=0,
    ) -> tuple:
        label = at(second + label_shift).strftime("%Y-%m-%d %H_%M")
        return (
            device,
            (at(second), at(second + length)),
            temperature,
            duration,
            num_events,
            label,
        )

    for device in ("pump", "007", None):
        minute = -200
        while minute < 200:
            minute += rng.choices([0, 1, 2, 6, 7, 30], [4, 20, 3, 2, 2, 1])[0]
            temperatures = rng.choices(
                [rng.uniform(20, 24) + 9 * (minute > 60), None, math.nan, math.inf],
                [30, 1, 1, 1],
            )
            row = make_window(
                device,
                minute * 60,
                temperatures[0],
                rng.uniform(5, 9),
                rng.randint(1, 9),
            )
            yield from [row] * rng.choices([1, 3], [9, 1])[0]
    yield from (
        make_window("edges", 0),
        make_window("edges", 0, label_shift=3600),
        make_window("edges", 60, num_events=0),
    )
    yield from (
        make_window("edges", 120, length=300),
        make_window("edges", 190),
        make_window("edges", 240.000001),
    )
    yield from (
        make_window("edges", 300, None, None),
        make_window("edges", EPOCH_OFFSET_SECONDS - 60),
        make_window("edges", 360, num_events=-2),
    )
    for bounds in (None, None, (None, None), (None, START), (START, None)):
        yield "edges", bounds, 25.0, 10.0, 1, "2026-03-16 00_00"


def _generate_batches(rng: random.Random, messages: list[tuple]) -> Iterator[tuple]:
    for job in ("raw_writer", "window_aggregator", "RAW_WRITER"):
        for partition in (0, 1, 2):
            partition_messages = [row for row in messages if row[0] == partition]
            for batch_id in range(0, 24, 2):
                first, last = sorted(
                    rng.sample(
                        partition_messages[batch_id * 25 : batch_id * 25 + 160], 2
                    )
                )
                committed_at = rng.choices(
                    [at((last[2] - START).total_seconds() + 2.5), first[2], None],
                    [8, 1, 1],
                )[0]
                row = (
                    job,
                    batch_id,
                    partition,
                    first[1],
                    last[1] + rng.choice([0, 1]),
                    last[2],
                    committed_at,
                )
                yield from [row] * rng.choices([1, 2], [9, 1])[0]
    yield "raw_writer", 1, 1, 0, 2**62, at(-9000), at(60000)
    yield "raw_writer", 3, 0, 90, 10, START, START
    yield "raw_writer", 5, 0, 64, 64, START, at(1)
    yield "raw_writer", 7, 77, 0, 500, START, at(1)
    yield "window_aggregator", 70000, 9, -5, 8, at(5), at(6)


def _generate_contract_rules() -> list[tuple]:
    rules = [
        ("1.0", "key", "device_id", "string", None, None),
        ("1.0", "body", "timestamp", "datetime", "iso8601", None),
        ("1.0", "body", "temperature", "float", None, None),
        (
            "1.0",
            "body",
            "status",
            "enum",
            None,
            ["ok", "warning", "error", None, 'say "hi" \\'],
        ),
        ("1.0", "body", "extra", "record", None, None),
        ("2.0", "key", "device_id", "enum", None, ["pump", "007"]),
        ("2.0", "key", "device_id", "float", None, None),
        ("2.0", "header", "event_duration", "float", None, None),
        ("2.0", "body", "status", "enum", None, None),
        ("2.0", "body", 'odd "name"', "string", None, None),
        ("2.0", "body", "temperature", "FLOAT", None, None),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]
