"""Helpers for writing small landing folders without Spark."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.schema import AMOUNT, DROPOFF, PASSENGERS, PICKUP, VENDOR
from tests.support import trip


def month_path(landing_dir, month: int) -> Path:
    return Path(landing_dir) / f"yellow_tripdata_2023-{month:02d}.parquet"


def append_month_trips(landing_dir, month: int, trips) -> Path:
    """Append a part file to a month's dataset, using that month's schema."""
    timestamp_type = pa.timestamp("us", "UTC" if month == 4 else None)
    schema = pa.schema(
        {
            VENDOR: pa.int64() if month == 1 else pa.int32(),
            PASSENGERS: pa.float64() if month in (1, 5) else pa.int64(),
            AMOUNT: pa.float64(),
            PICKUP: timestamp_type,
            DROPOFF: timestamp_type,
        }
    )
    return write_part_file(
        month_path(landing_dir, month), pa.Table.from_pylist(trips, schema)
    )


def write_part_file(folder: Path, table: pa.Table) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    part_path = folder / f"part-{len(list(folder.iterdir()))}.parquet"
    pq.write_table(table, part_path)
    return part_path


def write_drifted_months(landing_dir: Path) -> str:
    """Write one valid trip per month for January to April; three valid and two invalid for May."""
    for month in range(1, 5):
        append_month_trips(
            landing_dir, month, [trip(f"2023-0{month}-10 08:00", amount=10.0 * month)]
        )
    may_trips = [
        trip(amount=a, passengers=p) for a, p in ((10.0, None), (-2.0, 0.0), (4.0, 2.0))
    ]
    append_month_trips(
        landing_dir,
        5,
        [*may_trips, trip(vendor=None), trip("2023-04-30 23:00", amount=20.0)],
    )
    return str(landing_dir)
