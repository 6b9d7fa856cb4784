"""A small dataset of the edge cases that the table contracts allow.

All data is synthetic, including the deliberately corrupted files. It is also skewed: one site, one
record, one feed and one timestamp each account for about a third of their table.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path
from typing import Any

import pyarrow.parquet as pq

from pestlake.functions.outcomes import RESULTS
from pestlake.schemas import RECORD, SYSTEM_KEYS
from pestlake.sources.datasets import TABLES, table_path
from tests.support import FAILED, PASSED, arrow_table

NAN, INFINITY = float("nan"), float("inf")
# These timestamps fall in the DST gap and DST overlap of the test session's time zone.
SKIPPED = datetime(2025, 3, 9, 2, 30, 0, 1)
REPEATED = datetime(2025, 11, 2, 1, 30)
HOT_SITE = (40.7, -73.9)
EDGE_CASE_SITES = [
    (None, None),
    (None, -73.9),
    (NAN, -73.9),
    (40.7, INFINITY),
    (91.0, 0.0),
    (-73.9, 40.7),
    (0.0, 0.0),
    (-0.0, 0.0),
    (-0.0003, 0.0002),
    (10.0, 180.0),
    (10.0, -179.9996),
    (10.0002, 179.9997),
    (10.0001, -179.9999),
    (90.0, 0.0),
    (89.9997, 120.0),
    (89.9996, -60.0),
    (89.9995, 10.0),
]
FEEDS = ["citywide", "citywide", "citywide", "Citywide", "", "a/b %2F+é:*", "_hidden"]
ID_SUFFIXES = ["", "", "", " ", "~", "Z", "é", "\uffff", "\U0001f400", "/..", '"']
DIRTY_VALUES = [
    None,
    0,
    7,
    10001,
    1.5,
    True,
    [],
    {"a": None},
    "",
    " 0 ",
    "a\0b",
    "\u3000x\xa0",
    "03/01/2024",
]


def _make_record(rng: random.Random, record_id: str) -> dict[str, Any]:
    inspected_at = datetime(2023, 10, 1) + timedelta(
        days=5 * rng.randrange(40), hours=rng.choice([0, 0, 9])
    )
    if rng.random() < 0.06:
        inspected_at = rng.choice(
            [None, datetime(1923, 6, 1), datetime(1969, 12, 31, 23), SKIPPED, REPEATED]
        )
    grid_site = (
        40.7 + rng.randrange(14) * 0.000_57,
        -73.9 + rng.randrange(14) ** 1.3 * 0.000_53,
    )
    site = rng.choices(
        [HOT_SITE, grid_site, rng.choice(EDGE_CASE_SITES)], [33, 52, 15]
    )[0]

    def add_random_delay(*hours: float | None) -> datetime | None:
        delay = rng.choice(hours)
        return (
            inspected_at + timedelta(hours=delay)
            if inspected_at and delay is not None
            else None
        )

    return {
        "socrata_id": record_id,
        "inspection_type": rng.choice(["Routine", "Routine", "Révision", "", None]),
        "borough": rng.choice(
            ["Bronx", "Bronx", "Bronx", "Queens", "Queens", "BRONX", "", None]
        ),
        "zip_code": rng.choice(
            ["10001", "10001", "01002", "10003", "00000", "", "١٢٣٤٥", "10001\n", None]
        ),
        "inspection_date": inspected_at,
        "result": rng.choice(
            [*RESULTS, PASSED, PASSED, FAILED, FAILED, "passed", "", None]
        ),
        "approved_date": add_random_delay(None, -1, 0, 24, 24, rng.uniform(0, 900)),
        "latitude": site[0],
        "longitude": site[1],
        "nta": rng.choice(["North", "Søuth", "", None]),
        "community_board": rng.choice(["3", "03", None]),
        "created_at": add_random_delay(None, -2, 0, 24 * 7, 24 * 31, 24 * 400),
        "updated_at": rng.choice(
            [None, *[SKIPPED + timedelta(minutes=20 * n) for n in range(6)]]
        ),
    }


def _random_id(rng: random.Random) -> str:
    index = 3 if rng.random() < 0.33 else rng.randrange(800, 1000)
    return _make_id(index)


def _make_id(index: int) -> str:
    return f"row-{index // len(ID_SUFFIXES)}{ID_SUFFIXES[index % len(ID_SUFFIXES)] or index}"


def _as_text(value: Any) -> str | None:
    return (
        value.isoformat()
        if isinstance(value, datetime)
        else None if value is None else str(value)
    )


def _make_updates(rng: random.Random) -> list[dict[str, Any]]:
    received_times = [
        datetime(2025, 1, 20) + timedelta(days=days)
        for days in (*range(30), 40, 71, 200)
    ]
    rows = [
        {
            "arrival_id": 7 * n - 900,
            "received_at": rng.choice(received_times),
            **_make_record(rng, _random_id(rng)),
        }
        for n in range(450)
    ]
    return rows + rng.choices(rows, k=20) + [rows[5]] * 200


def _make_feed_records(rng: random.Random) -> list[dict[str, Any]]:
    timestamps = [
        None,
        datetime(1970, 1, 1),
        datetime(1969, 12, 30),
        REPEATED,
        *[SKIPPED] * 6,
    ]
    timestamps += [
        SKIPPED + timedelta(days=days) for days in (-8, -7, -1, 1, 2, 30, 31, 400)
    ]
    rows = []
    for index in range(500, 4000):
        record = _make_record(rng, _make_id(index))
        text_fields = {
            name: _as_text(record[name]) for name in RECORD if name not in SYSTEM_KEYS
        }
        if rng.random() < 0.1:
            text_fields[rng.choice(list(text_fields))] = rng.choice(
                [value for value in DIRTY_VALUES if isinstance(value, str)]
            )
        remarks = rng.choice([None, None, '"]},\n{\\ \U0001f400'])
        extras = {
            "feed": rng.choice(FEEDS),
            "created_at": rng.choice(timestamps),
            "remarks": remarks,
        }
        rows.append(record | text_fields | extras)
    return [*rows, {"socrata_id": "never-created", "feed": "idle"}]


def _make_later_snapshot(
    rng: random.Random, records: list[dict[str, Any]]
) -> list[dict[str, Any]]:
    """Return a source snapshot after deletes, updates and inserts, including one in a new feed."""
    retained = [
        row for row in records if row["feed"] != "_hidden" and rng.random() < 0.9
    ]
    updated = [
        row | {"result": "edited"} if rng.random() < 0.1 else row for row in retained
    ]
    inserted = [
        row | {"socrata_id": f"later-{n}"} for n, row in enumerate(records[:700])
    ]
    return [
        *updated,
        *inserted,
        {"socrata_id": "first", "feed": "new", "created_at": REPEATED},
    ]


def _make_cursors() -> list[dict[str, Any]]:
    positions = {
        "citywide": (_make_id(1500), "HISTORICAL_RUNNING"),
        "": ("", None),
        FEEDS[-2]: (None, "COMPLETE"),
        "gone": ("row-1", "PAUSED"),
    }
    return [
        {"feed": feed, "last_created_at": SKIPPED, "last_id": last_id, "status": status}
        for feed, (last_id, status) in positions.items()
    ]


def _make_bronze_object(rng: random.Random) -> Any:
    if rng.random() < 0.03:
        return rng.choice([None, 1, "row-1", [{":id": "nested"}], {}])
    record = _make_record(rng, _random_id(rng))
    key_mapping = rng.choice([SYSTEM_KEYS] * 9 + [{}])
    payload = {
        key_mapping.get(name, name): _as_text(value) for name, value in record.items()
    }
    while rng.random() < 0.25:
        payload[rng.choice([*RECORD, *SYSTEM_KEYS.values(), "Borough", "wärd"])] = (
            rng.choice(DIRTY_VALUES)
        )
    if rng.random() < 0.2:
        del payload[rng.choice(list(payload))]
    return payload


def _make_bronze_files(rng: random.Random) -> list[dict[str, Any]]:
    bodies = [
        json.dumps(
            [_make_bronze_object(rng) for _ in range(size)],
            indent=rng.choice([None, 1]),
        )
        for size in (200, *rng.choices(range(1, 25), k=30))
    ]
    bodies += [
        "",
        "",
        " [ ]\n",
        "null",
        '{"error": true}',
        bodies[1][:-9],
        bodies[2] + " x",
        bodies[3],
    ]
    rng.shuffle(bodies)
    name_templates = ["b{}.json"] * 6 + [
        "_{}.json",
        ".{}.json",
        "a b+%41é[{}].json",
        "10:30_{}.json",
        "{}.JSON",
        "{}.json.tmp",
    ]
    batch_days = [
        date(2025, 9, 24),
        date(2025, 9, 25),
        date(2025, 9, 25),
        date(2025, 12, 5),
        date(2025, 12, 6),
    ]
    landing_times = [
        SKIPPED,
        datetime(2025, 9, 30),
        datetime(2025, 10, 1),
        REPEATED,
        datetime(2026, 1, 1),
    ]
    return [
        {
            "source_file": name_templates[index % len(name_templates)].format(index),
            "batch_day": rng.choice(batch_days),
            "landed_at": rng.choice(landing_times),
            "body": body,
        }
        for index, body in enumerate(bodies)
    ]


def write_data_folder(folder: Path, tables: dict[str, list[dict[str, Any]]]) -> str:
    """Write all tables as Parquet. Any table missing from `tables` is written empty."""
    for name, columns in TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, [])), table_path(str(folder), name)
        )
    return str(folder)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict[str, Any]]]:
    """Generate the rows of each table, in random order."""
    rng = random.Random(seed)
    tables = {
        "inspections": [
            {"id": (1 << 40) + 3 * n, **_make_record(rng, _make_id(n))}
            for n in range(900)
        ],
        "inspection_updates": _make_updates(rng),
        "feed_records": _make_feed_records(rng),
        "feed_cursors": _make_cursors(),
        "bronze_files": _make_bronze_files(rng),
    }
    tables["feed_records_later"] = _make_later_snapshot(
        random.Random(seed), tables["feed_records"]
    )
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
