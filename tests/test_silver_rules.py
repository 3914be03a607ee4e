"""Tests for landing-to-Silver validation rules, normalization and the Silver schema."""

import time
from datetime import date, datetime, timedelta, timezone

import pytest

from meterlake import (
    LandingFile,
    MissingColumnsError,
    as_silver,
    normalize,
    rejected_rows,
    to_silver,
    valid_trips,
)
from meterlake.schema import AMOUNT, DROPOFF, PASSENGERS, PICKUP, SILVER_SCHEMA, VENDOR
from meterlake.session import session_settings, create_small_df
from tests.support import make_raw_df, trip, collect_tuples

MAY_FILE = LandingFile("may.parquet", "unused", date(2023, 5, 17))


def landed(spark, trips, file=MAY_FILE):
    return normalize(make_raw_df(spark, trips), file)


def test_to_silver_selects_only_schema_columns_in_order(spark):
    ingested_at = datetime(2023, 6, 1, 12, tzinfo=timezone.utc)
    raw_df = make_raw_df(spark, [trip()])
    silver = to_silver(
        raw_df, month=MAY_FILE.month, source_file=MAY_FILE.name, ingested_at=ingested_at
    )

    assert silver.dtypes == list(SILVER_SCHEMA.items())
    assert list(silver.toArrow().to_pylist()[0].values()) == [
        1,
        1.0,
        10.0,
        datetime(2023, 5, 10, 8),
        datetime(2023, 5, 10, 8, 10),
        date(2023, 5, 1),
        8,
        "may.parquet",
        ingested_at,
    ]


@pytest.mark.parametrize(
    ("row", "reason"),
    [
        (trip("2023-05-01 00:00"), None),
        (trip("2023-05-31 23:59:59.999999", minutes=600), None),
        (trip(minutes=0), None),
        (trip(passengers=None), None),
        (trip(amount=-2.0), None),
        (trip(amount=float("nan")), None),
        (trip(None), "null_pickup"),
        (trip("2023-04-30 23:59:59.999999"), "outside_month"),
        (trip("2023-06-01 00:00"), "outside_month"),
        (trip("2022-05-10 08:00", minutes=None, vendor=None), "outside_month"),
        (trip(minutes=None, amount=None), "null_dropoff"),
        (trip(minutes=-1, vendor=None), "dropoff_before_pickup"),
        (trip(vendor=None, amount=None), "null_vendor"),
        (trip(amount=None), "null_amount"),
    ],
)
def test_row_is_valid_or_rejected_by_first_failing_rule(spark, row, reason):
    landing_df = landed(spark, [row, row])

    assert valid_trips(landing_df).count() == (0 if reason else 2)
    assert collect_tuples(rejected_rows(landing_df), "reject_reason") == (
        [(reason,)] * 2 if reason else []
    )


def test_december_file_excludes_next_year_pickups(spark):
    december_file = LandingFile("december.parquet", "unused", date(2023, 12, 15))
    landing_df = landed(
        spark, [trip("2023-12-31 23:59"), trip("2024-01-01 00:00")], december_file
    )

    assert collect_tuples(valid_trips(landing_df), "pickup_month", "pickup_hour") == [
        (date(2023, 12, 1), 23)
    ]


def test_missing_columns_are_sorted_and_case_sensitive(spark):
    raw_df = (
        make_raw_df(spark, [])
        .drop(PICKUP, DROPOFF)
        .withColumnRenamed(AMOUNT, "Total_Amount")
    )

    with pytest.raises(MissingColumnsError) as exc_info:
        normalize(raw_df, MAY_FILE)

    assert (
        str(exc_info.value)
        == f"Missing required columns: {AMOUNT}, {DROPOFF}, {PICKUP}"
    )
    assert exc_info.value.source == "may.parquet"
    assert isinstance(exc_info.value, ValueError)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_tz_aware_timestamps_normalize_to_utc_in_any_session_timezone(spark, zone):
    # These two instants have the same local time in New York because DST ends between them.
    instants = [
        datetime(2023, 11, 5, hour, 30, 0, 1, tzinfo=timezone.utc) for hour in (5, 6)
    ]
    schema = {VENDOR: "int", PASSENGERS: "bigint", AMOUNT: "float"}
    schema |= {PICKUP: "timestamp", DROPOFF: "timestamp"}

    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        raw_df = create_small_df(
            spark, [(2, 3, 1.5, ts, ts) for ts in instants], schema
        )
        rows = collect_tuples(
            normalize(raw_df, MAY_FILE), VENDOR, PASSENGERS, AMOUNT, PICKUP
        )

    assert rows == [(2, 3.0, 1.5, ts.replace(tzinfo=None)) for ts in instants]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_values_cast_to_null_without_raising(spark, ansi):
    # The malformed strings are synthetic test data.
    schema = {
        VENDOR: "double",
        **dict.fromkeys([PASSENGERS, AMOUNT, PICKUP, DROPOFF], "string"),
    }
    rows = [
        (1e300, "two", "12,50", "2023-02-30 10:00:00", "2023"),
        (2.0, " 1.0 ", "-.5", " 2023-05-10T08:00:00 ", "2023-05-10 08:00:00Z"),
    ]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed_rows = collect_tuples(
            normalize(create_small_df(spark, rows, schema), MAY_FILE), *schema
        )

    assert parsed_rows == [(None,) * 5, (2, 1.0, -0.5, datetime(2023, 5, 10, 8), None)]


def test_string_parsing_preserves_fractional_seconds_and_infinity(spark):
    schema = dict.fromkeys([VENDOR, PASSENGERS, AMOUNT, PICKUP, DROPOFF], "string")
    row = (
        "1",
        "-Infinity",
        "1.0E9",
        "2023-05-31 23:59:59.999999",
        "2023-06-01T00:00:00.5",
    )

    (parsed_row,) = collect_tuples(
        normalize(create_small_df(spark, [row], schema), MAY_FILE), *schema
    )

    assert parsed_row[:3] == (1, float("-inf"), 1e9)
    assert parsed_row[4] - parsed_row[3] == timedelta(microseconds=500_001)


def collect_ingestion_timestamps(spark, ingested_at):
    silver = as_silver(valid_trips(landed(spark, [trip()] * 20)), ingested_at)
    return set(silver.repartition(4).toArrow()["ingested_at"].to_pylist())


def test_ingested_at_defaults_to_single_current_timestamp(spark):
    (ingested_at,) = collect_ingestion_timestamps(spark, None)

    assert abs(datetime.now(timezone.utc) - ingested_at) < timedelta(minutes=1)


def test_naive_ingested_at_is_treated_as_utc_in_any_host_timezone(spark, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "BRT3")
        time.tzset()
        timestamps = collect_ingestion_timestamps(spark, datetime(2023, 6, 1, 12))
    time.tzset()

    assert timestamps == {datetime(2023, 6, 1, 12, tzinfo=timezone.utc)}
