"""Table names, column names and schemas of the landing, Silver and Gold layers.

A schema is an ordered mapping from column name to Spark SQL type.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from meterlake.errors import MissingColumnsError

Schema = Mapping[str, str]

SILVER_NAME = "yellow_trips"
MONTHLY_GOLD_NAME = "monthly_average_total_amount"
HOURLY_GOLD_NAME = "may_hourly_average_passengers"

VENDOR = "VendorID"
PASSENGERS = "passenger_count"
AMOUNT = "total_amount"
PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
DISTANCE = "trip_distance"
PICKUP_ZONE = "PULocationID"
DROPOFF_ZONE = "DOLocationID"
ROUTE_COLUMNS = (PICKUP_ZONE, DROPOFF_ZONE)

MONTH = "pickup_month"
HOUR = "pickup_hour"
SOURCE_FILE = "source_file"
FILE_MONTH = "file_month"
INGESTED_AT = "ingested_at"

# Columns required in every source, in the order they appear in error messages.
REQUIRED_COLUMNS = (VENDOR, PASSENGERS, AMOUNT, DROPOFF, PICKUP)

# The charges that make up a trip's total amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# All columns of a monthly file, with types wide enough for every month.
LANDING_SCHEMA: Schema = {
    VENDOR: "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    PASSENGERS: "double",
    DISTANCE: "double",
    "RatecodeID": "double",
    "store_and_fwd_flag": "string",
    PICKUP_ZONE: "bigint",
    DROPOFF_ZONE: "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    AMOUNT: "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
}

# Trips have no primary key; rows that match on these five columns are the same trip.
TRIP_SCHEMA: Schema = {
    name: LANDING_SCHEMA[name] for name in (VENDOR, PASSENGERS, AMOUNT, PICKUP, DROPOFF)
}

SILVER_SCHEMA: Schema = {
    **TRIP_SCHEMA,
    MONTH: "date",
    HOUR: "int",
    SOURCE_FILE: "string",
    INGESTED_AT: "timestamp",
}

QUARANTINE_SCHEMA: Schema = {
    **TRIP_SCHEMA,
    SOURCE_FILE: "string",
    "reject_reason": "string",
}

MONTHLY_GOLD_SCHEMA: Schema = {
    MONTH: "date",
    "average_total_amount": "double",
    "trip_count": "bigint",
    "negative_amount_count": "bigint",
}

HOURLY_GOLD_SCHEMA: Schema = {
    HOUR: "int",
    "average_passenger_count": "double",
    "trip_count": "bigint",
    "null_passenger_count": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers and parsers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def find_missing_columns(columns: Iterable[str]) -> list[str]:
    """Return the required columns missing from `columns`. Matching is case-sensitive."""
    present_columns = set(columns)
    return [name for name in REQUIRED_COLUMNS if name not in present_columns]


def require_columns(columns: Iterable[str], source: str | None = None) -> None:
    """Raise `MissingColumnsError` if any required column is missing."""
    if missing_columns := find_missing_columns(columns):
        raise MissingColumnsError(missing_columns, source)
