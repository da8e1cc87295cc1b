"""Small synthetic test tables that cover the edge cases the schemas allow.

Rows are shuffled and skewed towards one station and one file, and values cluster at thresholds and
window boundaries. Arrival times need not increase with the ids. Malformed lines are deliberate.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from plumewatch.functions.times import (
    DAY_MS,
    HOUR_MS,
    MAX_EVENT_TIME_MS,
    MINUTE_MS,
    midnight_ms,
)
from plumewatch.sources.tables import SCHEMAS

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
START_MS = midnight_ms(date(2024, 3, 9))
SPAN_MS = 3 * DAY_MS
SKEWED_STATION = "Busy Tunnel"
STATION_NAMES = [
    SKEWED_STATION,
    "busy tunnel",
    'Quay, "North"',
    "100% N/S",
    "Ærø 🌫",
    " ",
    "Park",
    "Parks",
    "Yard",
]
EDGE_VALUES = [
    50.0,
    55.0,
    0.0,
    -0.0,
    100.0,
    120.0,
    200.0,
    300.0,
    1000.0,
    9999.0,
    -999.0,
    5e-324,
]
INVALID_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_TIMES = [
    None,
    -1,
    0,
    1,
    MAX_EVENT_TIME_MS,
    MAX_EVENT_TIME_MS + 1,
    LONG_MIN,
    LONG_MAX,
]
EDGE_NUMBER_STRINGS = [
    *(
        "",
        " ",
        "n/a",
        "+7",
        "-0",
        "007",
        " 7",
        "7 ",
        "\t7",
        "7.0",
        "7.",
        ".5",
        "1e2",
        "1E-4",
    ),
    *(
        "NaN",
        "-NaN",
        "nan",
        "Infinity",
        "-Infinity",
        "inf",
        "1e999",
        "0x10",
        "1_0",
        "7d",
        "7.5F",
    ),
    *(
        "NaNd",
        "４２",
        "\u00a07",
        "4//s2",
        "////ss4",
        "/ /s4",
        '"7"',
        "7\u2028",
        "7\x0b",
        "-2e23",
    ),
    *(
        "2147483647",
        "2147483648",
        "-2147483648",
        "3000000000",
        "-3000000000",
        "10000000",
        "--7",
    ),
    *(str(LONG_MAX), str(LONG_MAX + 1), "282879384806159000", "0" * 30 + "5"),
]
SHORT_LINES = [
    "",
    ",",
    ",,",
    "42",
    "42,",
    "42,,",
    "abc",
    "abc,",
    " ",
    "3000000000",
    "4//s2",
]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

Row = tuple[Any, ...]


def to_utc_datetime(millis: int, micros: int = 0) -> datetime:
    """Convert an epoch timestamp to a UTC datetime."""
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(
        milliseconds=millis, microseconds=micros
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence[Any]]) -> pa.Table:
    """Build an Arrow table. ``schema`` is DDL such as ``"a int, b string"``, or a table name."""
    columns = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    fields = pa.schema([(name, ARROW_TYPES[type_name]) for name, type_name in columns])
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def write_tables(folder: Path, **table_rows: Iterable[Sequence[Any]]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, table_rows.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def generate_edge_case_rows(seed: int) -> dict[str, list[Row]]:
    """Generate shuffled rows for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {
        "feeds": _generate_feeds(rng),
        "feed_lines": _generate_feed_lines(rng),
        "watched_folders": [
            ("data/a", SKEWED_STATION),
            ("data/b", ""),
            ("data/Ø c", "Park"),
            ("x", "Yard"),
        ],
        "dropped_files": _generate_dropped_files(rng),
        "readings": _generate_readings(rng),
        "observations": _generate_observations(rng),
        "stations": _generate_stations(rng),
        "alert_rules": _generate_alert_rules(),
        "limit_changes": _generate_limit_changes(rng),
        "inspections": _generate_inspections(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _random_station(rng: random.Random) -> str | None:
    return (
        SKEWED_STATION
        if rng.random() < 0.33
        else rng.choice([*STATION_NAMES, "", None, "Two\nlines\r"])
    )


def _random_timestamp(rng: random.Random, base_ms: float) -> int | None:
    if rng.random() < 0.03:
        return rng.choice(EDGE_TIMES)
    window_start_ms = int(base_ms) // (15 * MINUTE_MS) * (15 * MINUTE_MS)
    return window_start_ms + rng.choice([0, 0, 0, 1, -1, rng.randrange(15 * MINUTE_MS)])


def _random_line(
    rng: random.Random, line_index: int, time_first: bool, may_be_short: bool
) -> str:
    if may_be_short and rng.random() < 0.06:
        return rng.choice(SHORT_LINES)
    co = rng.choice(
        [49, 50, 51, 54, 55, 99, 100, 119, 120, 199, 200, rng.randrange(-5, 260)]
    )
    ts_ms = START_MS + (line_index + rng.choice([0, 0, 0, 0, -1, -9])) * HOUR_MS
    fields = [
        rng.choice(EDGE_NUMBER_STRINGS) if rng.random() < 0.25 else str(co),
        str(ts_ms),
    ]
    if rng.random() < 0.04:
        fields[1] = rng.choice(EDGE_NUMBER_STRINGS)
    return ",".join(fields[::-1] if time_first else fields) + rng.choice(
        ["", "", "", ",", ",x,"]
    )


def _generate_feeds(rng: random.Random) -> list[Row]:
    rows = []
    for feed_id in range(-2, 45):
        file_id = rng.randrange(24) if feed_id > 2 else 0
        file_layout = "time_first" if file_id % 2 else "co_first"
        layout = rng.choice([file_layout] * 8 + ["co_first", "time_first", "CO_FIRST"])
        station = rng.choice([*STATION_NAMES, "", *(f"Site {i}" for i in range(20))])
        rows.append((feed_id, station, file_id, f"exports/log {file_id}.csv", layout))
    return rows


def _generate_feed_lines(rng: random.Random) -> list[Row]:
    rows = []
    for file_id in [*range(21), 30]:
        offset = 0
        for line_index in range(400 if file_id == 0 else rng.randrange(1, 70)):
            line = _random_line(
                rng,
                line_index,
                time_first=file_id % 2 == 1,
                may_be_short=file_id % 3 == 1,
            )
            rows.append((file_id, offset, line))
            offset += len(line.encode()) + 1
    return rows


def _generate_dropped_files(rng: random.Random) -> list[Row]:
    rows: list[Row] = []
    lines_by_path: dict[tuple[str, str], list[str]] = {}
    for file_index in range(180):
        folder = rng.choice(
            ["data", "data/a", "data/a/old", "data/A", "data/b", "data/Ø c"]
        )
        name = rng.choice([*(f"{i}.csv" for i in range(7)), ".part.csv", "_part.csv"])
        path = ("data/a", "busy.csv") if rng.random() < 0.33 else (folder, name)
        new_lines = [
            _random_line(rng, i, True, file_index % 3 == 0)
            for i in range(rng.randrange(14))
        ]
        old_lines = lines_by_path.get(path, [])
        copied_lines = rng.choice([new_lines, *lines_by_path.values()])
        lines = rng.choice(
            [
                new_lines,
                old_lines + new_lines,
                old_lines,
                old_lines[1:] * 2,
                copied_lines,
                [""],
            ]
        )
        lines_by_path[path] = lines
        ending = rng.choice(["\n", "\n", "\n", "\r\n", "\r"])
        text = rng.choice(
            [ending.join(lines), "".join(line + ending for line in lines)]
        )
        modified_at = to_utc_datetime(START_MS + rng.randrange(SPAN_MS // 1000) * 1000)
        rows.append(
            (
                file_index * 7 - 20,
                *path,
                modified_at,
                None if rng.random() < 0.08 else text,
            )
        )
    return rows


def _generate_readings(rng: random.Random, num_rows: int = 2400) -> list[Row]:
    rows: list[Row] = []
    for i in range(num_rows):
        now_ms = START_MS + SPAN_MS * i // num_rows
        station = (
            _random_station(rng) if rng.random() < 0.8 else f"Site {rng.randrange(20)}"
        )
        sensor_id = rng.randrange(3) + (
            STATION_NAMES.index(station) * 2 if station in STATION_NAMES else 40
        )
        ts_ms = _random_timestamp(
            rng, now_ms - rng.choice([0] * 8 + [HOUR_MS, 7 * HOUR_MS, 2 * DAY_MS])
        )
        if ts_ms == MAX_EVENT_TIME_MS and i < 0.9 * num_rows:
            ts_ms = 0
        typical_co = rng.randrange(440) / 4
        severe_co = 200.0 + rng.randrange(9)
        co = rng.choices(
            [
                typical_co,
                severe_co,
                rng.choice(EDGE_VALUES),
                rng.choice(INVALID_VALUES),
            ],
            weights=[70, 40 if sensor_id >= 40 else 2, 20, 4],
        )[0]
        if sensor_id == 12 and rng.random() < 0.9:
            co = rng.choice([0.0, -0.0])
        if rows and rng.random() < 0.08:
            _, sensor_id, station, resent_co, ts_ms, _ = rng.choice(rows[-40:])
            co = rng.choice([co, resent_co])
        received_ms = now_ms // (10 * MINUTE_MS) * (10 * MINUTE_MS)
        received_ms += rng.choice([0] * 40 + [-DAY_MS, -3 * HOUR_MS, 2 * HOUR_MS])
        received_at = to_utc_datetime(received_ms, micros=rng.choice([0, 0, 0, 1, -1]))
        rows.append((i * 3 - 100, sensor_id, station, co, ts_ms, received_at))
    return rows


def _generate_observations(rng: random.Random) -> list[Row]:
    values = [None, 50, 51, 100, -999, 2**31 - 1, *range(0, 130, 7)]
    rows = [
        (
            _random_station(rng),
            rng.choice(values),
            _random_timestamp(rng, START_MS + rng.randrange(SPAN_MS)),
        )
        for _ in range(900)
    ]
    return rows + rows[:60]


def _generate_stations(rng: random.Random) -> list[Row]:
    rows = [
        (SKEWED_STATION, "Centre", 0, 0),
        ("Park", "Centre", 900, 1200),
        ("Yard", None, -1500, 0),
        ("100% N/S", "", 1501, 0),
        ("Ærø 🌫", "Isles", None, 0),
        (" ", "Far", 2**31 - 1, -(2**31)),
    ]
    coordinates = range(-2400, 2401, 150)
    random_sites = [
        (f"Site {i}", "Sites", *rng.choices(coordinates, k=2)) for i in range(12)
    ]
    clustered_sites = [(f"Site {i}", "Sites", 1493 + i // 2, 0) for i in range(12, 19)]
    return rows + random_sites + clustered_sites


def _generate_alert_rules() -> list[Row]:
    return [
        (1, "low", "<", 55.0, ["log", "Log", "log", None]),
        (2, "high", ">", 50.0, ['"board"', ""]),
        (3, "high", ">", 50.0, None),
        (4, "any", "<", math.inf, []),
        (5, "all", ">", -math.inf, ["værksted"]),
        (6, "not a number", "<", math.nan, ["log"]),
        (7, "draft", ">", None, ["log"]),
        (8, "off", "<=", 80.0, ["log"]),
        (9, "unset", None, 80.0, ["log"]),
        (10, "fine", ">", 199.5, [None]),
    ]


def _generate_limit_changes(rng: random.Random) -> list[Row]:
    limits = [None, math.nan, math.inf, -math.inf, 0.0, 55.0, 80.0, 100.0]
    start_times = range(START_MS, START_MS + SPAN_MS, 6 * HOUR_MS)
    rows = [
        (
            change_id,
            _random_station(rng),
            _random_timestamp(rng, rng.choice(start_times)),
            rng.choice(limits),
        )
        for change_id in range(90)
    ]
    return rows + rows[:10]


def _generate_inspections(rng: random.Random) -> list[Row]:
    dates = [None, *(date(2024, 3, day) for day in range(8, 13))]
    sensor_ids = [None, 99, *range(16)]
    return [
        (
            i,
            rng.choice(sensor_ids),
            rng.choice(dates),
            rng.choice([True, False, False, None]),
        )
        for i in range(120)
    ]
