"""Small synthetic versions of all source tables, with a high rate of edge cases.

Values are drawn from short lists, so ties, rounding midpoints and boundary values are frequent. The
date range includes a year boundary and the hour skipped by European daylight saving time. The data
is skewed: one meter ID has a third of the rows, and one message is duplicated hundreds of times.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from gridtally.functions.csv_fields import HEADER_LINE
from gridtally.schema import READING_COLUMNS, TABLE_SCHEMAS

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

METERS = {
    "ALD-0000": "Aldervane",
    "ALD-0001": "Aldervane",
    "BRU-0002": "Brunmarsh",
    "ÖST-123456": 'Östra, "Övre"',
    "ZZZ-0009": "Brunmarsh",
}
EDGE_CASE_IDS = [
    None,
    "",
    " ALD-0001",
    "ald-0001",
    "ALD–01x007y",
    "no digits",
    "#1",
    "𝔸-1",
    "\uffee-1",
]
EDGE_CASE_REGIONS = [
    None,
    "",
    "Aldervane ",
    "ALDERVANE",
    "two\nlines",
    "a\r\nb\r",
    "c:\\",
    "\tx",
    "Ab",
]

DENSE_DAYS = [date(2025, 3, 27) + n * DAY for n in (*range(18), 34, 35)]
SPARSE_DAYS = [
    date(2024, 12, 30) + n * DAY
    for n in (*range(8), 30, 31, 45, 46, 47, 48, 60, 125, 126)
]


def _midnight(day: date) -> datetime:
    return datetime.combine(day, datetime.min.time())


def _generate_reading(rng: random.Random, meter: str, time: datetime) -> dict:
    is_stuck = meter == "BRU-0002" and time.day % 3 != 0
    is_sagging = time.day % 5 == 0 and time.hour > 15
    reading = {
        "timestamp": time,
        "meter_id": meter,
        "region": METERS[meter],
        "consumption_kwh": rng.choice(
            [0.7] * 40 * is_stuck
            + [0.0, 0.1, 0.3, 0.335, 0.335, 0.0025, 1.005, 2.675, -0.005]
        ),
        "solar_generation_kwh": rng.choice([0.0, 0.0, 0.1, 1.115, 3.0, -0.2]),
        "ev_charging_kwh": rng.choice([0.0, 0.0, 0.0, 0.2, 6.9999, -1.0]),
        "voltage_v": rng.choice(
            [206.99] * 9 * is_sagging + [230.0] * 9 + [207.0, 253.0, 253.01]
        ),
        "temperature_c": rng.choice(
            [-0.5, -2.0, 0.0, 3.335, 9.99, 10.0, 12.0, 24.0, 31.5]
        ),
        "fault_flag": rng.choice([0] * 30 + [1]),
    }
    edge_cases = {
        "timestamp": [
            None,
            time + TICK,
            time + HOUR - TICK,
            datetime(1969, 12, 31, 23, 30),
        ],
        "meter_id": EDGE_CASE_IDS,
        "region": EDGE_CASE_REGIONS,
        "consumption_kwh": [None, 9999.9999, -3.0],
        "solar_generation_kwh": [None],
        "ev_charging_kwh": [None],
        "voltage_v": [None, 0.0, 100.0, 400.0, 400.01],
        "temperature_c": [None, -40.0, -40.01, 50.0, 85.0],
        "fault_flag": [None, 2, -1],
    }
    for column, values in edge_cases.items():
        if rng.random() < 0.02:
            reading[column] = rng.choice(values)
    return reading


def _generate_feed(rng: random.Random) -> list[dict]:
    hours = [_midnight(day) + hour * HOUR for day in DENSE_DAYS for hour in range(24)]
    hours += [
        _midnight(day) + hour * HOUR for day in SPARSE_DAYS for hour in (0, 1, 23)
    ]
    delays = [HOUR] * 8 + [
        2 * HOUR + TICK,
        0 * HOUR,
        -TICK,
        48 * HOUR,
        48 * HOUR + TICK,
        40 * DAY,
    ]
    feed = [
        _generate_reading(rng, meter, time) | {"received_at": time + rng.choice(delays)}
        for time in hours
        for meter in [*METERS, "ALD-0000"]
        for _ in range(rng.choice([0] + [1] * 20 + [2]))
    ]
    # Add one date each with no clean reading, no consumption and no temperature.
    overrides = [{"fault_flag": 1}, {"consumption_kwh": None}, {"temperature_c": None}]
    for day, override in enumerate(overrides, start=28):
        time = datetime(2025, 6, day, 5)
        defaults = {"received_at": time, "fault_flag": 0}
        feed.append(_generate_reading(rng, "ALD-0001", time) | defaults | override)
    # End one meter's readings with faults exactly a day apart and just over a day apart.
    for time in (0 * DAY, DAY, 2 * DAY, 3 * DAY + TICK):
        time += datetime(2025, 6, 1)
        fault = {
            "timestamp": time,
            "meter_id": "ZZZ-0009",
            "fault_flag": 1,
            "received_at": time,
        }
        feed.append(_generate_reading(rng, "ZZZ-0009", time) | fault)
    ids = [*range(-70, len(feed) - 72), 2**63 - 1, -(2**63)]
    rng.shuffle(ids)
    feed = [row | {"message_id": message_id} for row, message_id in zip(feed, ids)]
    feed += rng.sample(feed, 150) + [feed[500]] * 400
    rng.shuffle(feed)
    return feed


def _format_csv_line(values: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def _generate_landed_lines(rng: random.Random) -> list[dict]:
    def make_fields() -> list:
        time = (
            _midnight(rng.choice(DENSE_DAYS[:2] + SPARSE_DAYS[:2]))
            + rng.randrange(4) * HOUR
        )
        meter = rng.choice(list(METERS))
        flag = rng.choice([0, 0, 0, 1, -1])
        kwh = rng.choice([0.335, 1.005])
        return [time, meter, METERS[meter], kwh, 0.0, 0.0, 230.0, -1.5, flag]

    def make_valid_lines(count: int) -> list[str]:
        quoting = [csv.QUOTE_MINIMAL, csv.QUOTE_ALL]
        return [
            _format_csv_line(make_fields(), rng.choice(quoting)) for _ in range(count)
        ]

    def with_field(position: int, *values: str) -> list[str]:
        rows = [make_fields() for _ in values]
        return [
            _format_csv_line([*r[:position], v, *r[position + 1 :]])
            for r, v in zip(rows, values)
        ]

    # Deliberately malformed synthetic lines.
    malformed_lines = [
        *with_field(0, "", "2025-02-30 10:00:00", "2025-03-01 24:00:00"),
        *with_field(0, "1.3.2025", "2025-3-1 1:00:00"),
        *with_field(1, "", " ", "#7", "back\\slash"),
        *with_field(3, "", "NaN", "Infinity", "-inf", "1e999"),
        *with_field(3, "1.5f", "2d", "0x10", "1,5", "1_0", "."),
        *with_field(8, "", "0.0", "1e0", "yes", "99999999999"),
        _format_csv_line(make_fields()[:8]),
        _format_csv_line([*make_fields(), ""]),
        _format_csv_line([*make_fields(), "retry", 3]),
        _format_csv_line(["bad time", "ALD-0001", "", *make_fields()[3:]]),
        _format_csv_line([""] * 9, csv.QUOTE_ALL),
        ",,,,,,,,",
        "# remark",
        "junk " * 4000,
        "," * 30_000,
        _format_csv_line([*make_fields(), *["x"] * 70_000]),
        _format_csv_line([*make_fields(), *["x"] * 70_000], csv.QUOTE_ALL),
        "\t",
        "\x00\x01 \x1f",
        "2025-03-01 00:00:00,ALD-0001,Alder\rvane,1.5,0.0,0.0,230.0,-1.5,0",
        "ends in a carriage return\r",
        HEADER_LINE,
    ]
    swapped_header = ",".join(
        [*READING_COLUMNS[:4], *READING_COLUMNS[5:3:-1], *READING_COLUMNS[6:]]
    )
    duplicated_content = [HEADER_LINE, *make_valid_lines(12)]
    files = {
        "plain.csv": duplicated_content,
        "copy of 100% a+b=ö~1.csv": duplicated_content,
        "_upper/case.csv": [HEADER_LINE.upper(), "", *make_valid_lines(5), "   "],
        "exponents.csv": [
            HEADER_LINE,
            *with_field(3, "3.07e-01", "1E2", "+2.", ".5", "-0.25"),
        ],
        "dirty.csv": [HEADER_LINE, *make_valid_lines(20), *malformed_lines],
        "swapped.csv": [swapped_header, *make_valid_lines(4)],
        "headless.csv": make_valid_lines(4),
        "blank first.csv": ["", *make_valid_lines(3)],
        "only header.csv": [_format_csv_line(READING_COLUMNS, csv.QUOTE_ALL)],
        "first line lost.csv": [None, *make_valid_lines(3)],
    }
    lines = [
        {"file_name": name, "line_no": line_no, "raw_line": line}
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
        if line is not None
    ]
    rng.shuffle(lines)
    return [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_corrections(rng: random.Random, feed: list[dict]) -> list[dict]:
    reading_keys = [(row["meter_id"], row["timestamp"]) for row in rng.sample(feed, 60)]
    reading_keys += [("NEW-0001", datetime(2025, 7, 9, hour)) for hour in range(6)]
    changes = [
        _generate_reading(rng, "ALD-0001", datetime(2025, 1, 1))
        | {
            "meter_id": meter,
            "timestamp": time,
            "issued_at": datetime(2025, 8, rng.randint(1, 2)),
        }
        | {"change_type": rng.choice(["upsert", "upsert", "delete", "UPSERT", None])}
        for meter, time in rng.choices(reading_keys, k=200)
    ]
    # Delete every reading for one date.
    changes += [
        {
            "meter_id": row["meter_id"],
            "timestamp": row["timestamp"],
            "change_type": "delete",
        }
        | {"issued_at": datetime(2025, 9, 1)}
        for row in feed
        if row["timestamp"] and row["timestamp"].date() == SPARSE_DAYS[3]
    ]
    rng.shuffle(changes)
    changes = [
        change | {"correction_id": index} for index, change in enumerate(changes)
    ]
    return changes + changes[:20]


def _generate_meter_register() -> list[dict]:
    columns = TABLE_SCHEMAS["meter_register"].fieldNames()
    rows = [
        ("ALD-0000", "Aldervane", "flat", 1.0, False, False, None, None, "OLD-0036"),
        (
            "ALD-0001",
            "Aldervane",
            "bands",
            1.25,
            True,
            None,
            date(2025, 3, 30),
            None,
            "OLD-0036",
        ),
        ("BRU-0002", None, "late", 0.5, None, True, None, date(2025, 4, 1), "unlisted"),
        (
            "ÖST-123456",
            'Östra, "Övre"',
            "unknown",
            0.75,
            True,
            True,
            None,
            None,
            "LOOP-1",
        ),
        (
            "ald-0001",
            "Aldervane",
            None,
            None,
            None,
            None,
            date(2025, 5, 1),
            date(2025, 2, 1),
            None,
        ),
        ("LOOP-1", "Nowhere", None, 1.0, None, None, date(2026, 1, 1), None, "LOOP-2"),
        (
            "LOOP-2",
            "Nowhere",
            None,
            1.0,
            None,
            None,
            date(2025, 12, 31),
            None,
            "LOOP-1",
        ),
        (
            "SELF-1",
            "Brunmarsh",
            None,
            1.0,
            None,
            None,
            None,
            date(2025, 1, 2),
            "SELF-1",
        ),
    ]
    retired = [None, "flat", 1.0, None, None, None, date(2025, 1, 1)]
    rows += [
        (f"OLD-{n:04d}", *retired, f"OLD-{n - 1:04d}" if n else None) for n in range(37)
    ]
    return [dict(zip(columns, row)) for row in rows]


def _generate_visits(rng: random.Random, feed: list[dict]) -> list[dict]:
    faults = [row for row in feed if row["fault_flag"] == 1 and row["timestamp"]]
    delays = [0 * DAY, -TICK, HOUR / 2, 7 * DAY, 7 * DAY + TICK, 14 * DAY, -14 * DAY]
    visits = [
        {"meter_id": fault["meter_id"], "visited_at": fault["timestamp"] + delay}
        for fault, delay in zip(rng.sample(faults, 21), delays * 3)
    ]
    visits += [
        *visits[:4],
        {"meter_id": "ALD-0000"},
        {"visited_at": datetime(2025, 4, 1)},
    ]
    visits += [
        {"meter_id": m, "visited_at": datetime(2025, 6, 9)} for m in ("X", "ZZZ-0009")
    ]
    visits = [
        visit
        | {
            "visit_id": 100 - index,
            "outcome": rng.choice(["repaired", "no_fault", None]),
        }
        for index, visit in enumerate(visits)
    ]
    return visits + visits[:3]


def _generate_forecasts(rng: random.Random) -> list[dict]:
    forecasts = [
        {
            "region": region,
            "forecast_date": day,
            "issued_at": _midnight(day) - lead_time,
        }
        | {"temperature_c": rng.choice([None, -3.5, 0.25, 8.0, 15.75])}
        for day in DENSE_DAYS + SPARSE_DAYS
        for region in ("Aldervane", "Elsewhere")
        for lead_time in rng.choices([DAY, DAY, TICK, 0 * DAY, -HOUR], k=4)
    ]
    forecasts = [row | {"forecast_id": index} for index, row in enumerate(forecasts)]
    return forecasts + forecasts[:9]


def _generate_tariff_rates() -> list[dict]:
    rows = [
        (1, "flat", date(2020, 1, 1), 0, 24, 0.3335),
        (2, "flat", date(2025, 4, 1), 0, 24, 0.5),
        (3, "bands", date(2025, 1, 1), 0, 6, 0.1),
        (4, "bands", date(2025, 1, 1), 8, 24, 0.4),
        (5, "bands", date(2025, 1, 1), 4, 10, 0.25),
        (0, "bands", date(2025, 4, 5), 17, 19, -0.05),
        (6, "bands", date(2025, 4, 6), 22, 3, 9.0),
        (7, "late", date(2025, 3, 30), -5, 99, 0.2001),
    ]
    return [dict(zip(TABLE_SCHEMAS["tariff_rates"].fieldNames(), row)) for row in rows]


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    """Write rows to Parquet with the named source table's schema. Missing columns are null."""
    table = pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))
    pq.write_table(table, data_dir / f"{name}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Generate all edge-case tables and write them to ``data_dir``."""
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    limits = {"Aldervane": 1.005, "Brunmarsh": 0.7, 'Östra, "Övre"': None, "Empty": 1.0}
    tables = {
        "meter_readings": feed,
        "landed_lines": _generate_landed_lines(rng),
        "reading_corrections": _generate_corrections(rng, feed),
        "meter_register": _generate_meter_register(),
        "maintenance_visits": _generate_visits(rng, feed),
        "service_regions": [
            {"region": name, "base_load_kwh": 1.85, "limit_kwh": kwh}
            for name, kwh in limits.items()
        ],
        "weather_forecasts": _generate_forecasts(rng),
        "tariff_rates": _generate_tariff_rates(),
    }
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
