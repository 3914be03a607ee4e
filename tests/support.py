"""Helpers for building small inputs and for comparing results."""

import math
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
import pytest

from meterlake.periods import month_of
from meterlake.schema import (
    AMOUNT,
    DISTANCE,
    DROPOFF,
    DROPOFF_ZONE,
    HOUR,
    LANDING_SCHEMA,
    MONTH,
    PASSENGERS,
    PICKUP,
    PICKUP_ZONE,
    VENDOR,
)
from meterlake.session import create_small_df
from meterlake.statements import with_shared_ctes
from tests.odd_tables import TABLES


def trip(
    pickup="2023-05-10 08:00",
    minutes=10,
    amount=10.0,
    passengers=1.0,
    vendor=1,
    distance=2.0,
    route=(1, 2),
):
    """Build a trip record keyed by column name. None for `pickup` or `minutes` gives null timestamps."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        VENDOR: vendor,
        PASSENGERS: passengers,
        AMOUNT: amount,
        PICKUP: start,
        DROPOFF: (
            None
            if start is None or minutes is None
            else start + timedelta(minutes=minutes)
        ),
        DISTANCE: distance,
        PICKUP_ZONE: route[0],
        DROPOFF_ZONE: route[1],
    }


TRIP_FIELDS = {name: LANDING_SCHEMA[name] for name in trip()}


def make_raw_df(spark, trips):
    """Create a DataFrame of raw landing rows from `trips`."""
    return create_small_df(spark, [row.values() for row in trips], TRIP_FIELDS)


def make_trips_df(spark, trips):
    """Create a DataFrame of valid trips with derived pickup month and hour columns."""
    rows = [(*row.values(), month_of(row[PICKUP]), row[PICKUP].hour) for row in trips]
    return create_small_df(spark, rows, {**TRIP_FIELDS, MONTH: "date", HOUR: "int"})


def collect_tuples(df, *columns):
    """Collect a DataFrame as sorted tuples, selecting only `columns` if provided."""
    return _sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def run_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql).arrow())


def select(sql, data_dir):
    """Query the shared CTEs, such as `valid_trips`, in DuckDB and return a pandas DataFrame."""
    return run_sql(with_shared_ctes(sql), data_dir).to_pandas()


def _sort_rows(rows):
    def sort_key(value):
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, value)

    rows = list(rows)
    num_columns = len(rows[0]) if rows else 0
    # Sort by float columns last, since their values may differ by rounding error.
    columns = sorted(
        range(num_columns), key=lambda i: any(isinstance(row[i], float) for row in rows)
    )
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in columns])


def _values_match(one, other):
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual, expected, ordered=False):
    """Assert that two lists of tuples match, with a 1e-9 float tolerance and NaN equal to NaN."""
    if not ordered:
        actual = _sort_rows(actual)
        expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            pytest.fail(f"Found {actual_row}, expected {expected_row}")
    assert len(actual) == len(expected)


def _normalize_arrow_table(table):
    """Return an Arrow table's column types and rows, with timestamps cast to naive UTC."""
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table
    ]
    types = [
        (name, str(column.type)) for name, column in zip(table.column_names, columns)
    ]
    return types, list(zip(*(column.to_pylist() for column in columns)))


def assert_matches_sql(df, sql, data_dir, ordered=False):
    """Assert that `df` has the columns, types and rows that DuckDB returns for `sql`."""
    actual_types, actual = _normalize_arrow_table(df.toArrow())
    expected_types, expected = _normalize_arrow_table(run_sql(sql, data_dir))
    assert actual_types == expected_types
    assert_same_rows(actual, expected, ordered)
