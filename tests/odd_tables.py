"""Generate datasets with edge-case values that are rare in or absent from the sample tables.

All rows, including the corrupted texts and payloads, are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.schema import (
    AMOUNT,
    DISTANCE,
    DROPOFF,
    PASSENGERS,
    PICKUP,
    ROUTE_COLUMNS,
    VENDOR,
)

MONTHLY_TABLES = [f"trips_2023_{month:02d}" for month in range(1, 6)]
OTHER_TABLES = [
    "green_trips",
    "resent_trips",
    "trip_feed",
    "landing_files",
    "taxi_zones",
]
TABLES = MONTHLY_TABLES + OTHER_TABLES

NAN, INF = float("nan"), float("inf")
MICROSECOND = timedelta(microseconds=1)


def _add_edge_case_trips(rows, month, rng):
    start = datetime(2023, month, 1)
    end = datetime(2023, month + 1, 1)
    # 02:00-03:00 on 12 March does not exist in New York because of the DST transition.
    noon = datetime(2023, month, 12, 12)
    night = datetime(2023, month, 12, 2, 30)
    pickups = [start, start - MICROSECOND, end, end - MICROSECOND, noon, night, None]
    pickups += [
        datetime(1969, 12, 31, 23, 59),
        datetime(2023, 3, 12, 1, 59, 59, 500000),
    ]
    durations = [
        timedelta(0),
        MICROSECOND,
        -MICROSECOND,
        timedelta(hours=1),
        timedelta(days=200),
    ]
    amounts = [0.0, -0.0, 12.5, -12.5, 1e9, None]
    amounts += {1: [NAN], 3: [INF], 4: [INF, -INF]}.get(month, [])
    passenger_counts = [None, 0, -1, 3] + ([2.5, NAN, INF] if month in (1, 5) else [])

    def generate_trip():
        pickup = rng.choice(pickups)
        return rng.choice(rows) | {
            VENDOR: rng.choice([1, 2, -7, None]),
            PICKUP: pickup,
            DROPOFF: rng.choice(
                [None, *((pickup or noon) + duration for duration in durations)]
            ),
            AMOUNT: rng.choice(amounts),
            PASSENGERS: rng.choice(passenger_counts),
            DISTANCE: rng.choice([None, 0.0, -1.0, 2.0, NAN, 1e12]),
            "tip_amount": rng.choice([None, 1.0, NAN, -INF]),
            **{zone: rng.choice([None, 1, -5, 2**40]) for zone in ROUTE_COLUMNS},
        }

    duplicate_trip = rows[0] | {
        VENDOR: 2,
        AMOUNT: 12.5,
        PICKUP: night,
        DROPOFF: night + durations[3],
    }
    edge_cases = [generate_trip() for _ in range(400)]
    return (
        rows
        + edge_cases
        + [duplicate_trip] * (len(rows) // 2)
        + [dict.fromkeys(rows[0])]
    )


def _add_edge_case_deliveries(rows, rng):
    times = [
        "2023-03-12 02:30:00",
        " 2023-03-12T03:30:00 ",
        "2023-03-31 23:59:59",
        "2023-03-12",
    ]
    times += [
        "2023-02-29 10:00:00",
        "2023-03-12 24:00:00",
        "2023-3-12 02:30:00",
        "",
        None,
    ]
    numbers = [
        "12.5",
        " -12.50 ",
        "NaN",
        "+3",
        ".5",
        "1d",
        "Infinity",
        "0x1A",
        "1 2",
        "",
        None,
    ]
    file_names = ["yellow_tripdata_2023-03.parquet"] * 6 + [
        "yellow_tripdata_2023-00.parquet"
    ]
    file_names += [
        "yellow_tripdata_2023-03.parquet\n",
        "yellow_tripdata_2023-04.parquet",
        "",
    ]
    return rows + [
        {
            "source_file": rng.choice(file_names),
            VENDOR: rng.choice(["2", "2", " -7 ", "2.0", "9" * 25, None]),
            PICKUP: rng.choice(times),
            DROPOFF: rng.choice(times),
            PASSENGERS: rng.choice(numbers),
            AMOUNT: rng.choice(numbers),
        }
        for _ in range(3000)
    ]


def _add_edge_case_messages(rows, rng):
    times = [
        f"2023-03-12 {time_of_day}"
        for time_of_day in ("00:30:00", "02:30:00", "04:30:01", "06:30:01")
    ]
    times += [
        "1969-12-31 23:30:00",
        "2023-03-12T02:30:00",
        "2023-02-30 00:00:00",
        17,
        None,
    ]

    def generate_payload():
        report = json.dumps(
            {
                VENDOR: rng.choice([1, 2, -7, "2", 2.5, True, None]),
                PICKUP: rng.choice(times),
                DROPOFF: rng.choice(times),
                PASSENGERS: rng.choice([1, 2.5, "3", [1], {"n": 1}, None]),
                AMOUNT: rng.choice([12.5, -3, 1e300, "12.5", "NaN", None]),
            }
        )
        malformed = [
            None,
            report[:-1],
            report + " x",
            report + report,
            f"[{report}]",
            "null",
            " ",
        ]
        return rng.choice([report] * 12 + malformed)

    edge_cases = [
        {
            "message_id": -number,
            "trip_id": rng.choice([-1, 2**62, *range(60)]),
            "revision": rng.choice([1, 1, 1, 2, 3]),
            "cab_id": rng.choice([None, -1, 1, 2, 3, 4]),
            "received_at": datetime(2023, 3, 12, 3, 30)
            + rng.choice([0, 1, -1]) * MICROSECOND,
            "payload": generate_payload(),
        }
        for number in range(1, 500)
    ]
    return rows + edge_cases + [rows[0]] * 400 + edge_cases[:50]


def _add_edge_case_listing_entries(rows):
    entries = [("/landing/only_notes", "notes.txt", 1), ("/landing/dot", ".parquet", 1)]
    for month in range(1, 6):
        entries.append(
            ("/landing/hollow", f"yellow_tripdata_2023-0{month}.parquet", month - 1)
        )
    return rows + [
        rows[0]
        | {
            "file_path": f"{folder}/{name}",
            "folder": folder,
            "file_name": name,
            "size_bytes": size,
        }
        for folder, name, size in entries
    ]


def write_edge_case_tables(sample_dir: Path, target_dir: Path) -> str:
    """Write the sample tables plus edge cases, duplicating a trip and a message hundreds of times.

    The February table is empty.
    """
    rng = random.Random(7)
    for name in TABLES:
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in MONTHLY_TABLES:
            month = MONTHLY_TABLES.index(name) + 1
            rows = [] if month == 2 else _add_edge_case_trips(rows, month, rng)
        elif name == "resent_trips":
            rows = _add_edge_case_deliveries(rows, rng)
        elif name == "trip_feed":
            rows = _add_edge_case_messages(rows, rng)
        elif name == "landing_files":
            rows = _add_edge_case_listing_entries(rows)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_empty_tables(sample_dir: Path, target_dir: Path) -> str:
    """Write empty tables with the same schemas as the sample tables."""
    for name in TABLES:
        schema = pq.read_schema(sample_dir / f"{name}.parquet")
        pq.write_table(schema.empty_table(), target_dir / f"{name}.parquet")
    return str(target_dir)
