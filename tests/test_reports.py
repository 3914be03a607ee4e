"""Tests for reports with non-default periods and limits against brute-force reference results."""

import random
from collections import Counter
from datetime import date, datetime, time, timedelta

import pytest

from meterlake import Period
from meterlake.analytics import fleet_load, trends, zones
from meterlake.quality.gaps import reporting_gaps
from meterlake.schema import (
    AMOUNT,
    DROPOFF,
    MONTH,
    PASSENGERS,
    PICKUP,
    ROUTE_COLUMNS,
    VENDOR,
)
from meterlake.session import create_small_df
from tests.support import assert_same_rows, trip, make_trips_df, collect_tuples

LEAP_FEBRUARY = Period.of("2024-02")
HOUR, DAY = timedelta(hours=1), timedelta(days=1)
MIDNIGHTS = [datetime.combine(day, time()) for day in LEAP_FEBRUARY.days]


@pytest.fixture(scope="module")
def rows():
    """Generate trips in and around February on a half-hour grid so many pickups and dropoffs tie."""
    rng = random.Random(11)
    return [
        trip(
            datetime(2024, 1, 28) + rng.randrange(36 * 48) * HOUR / 2,
            minutes=rng.choice([0, 0.001, 30, 60, 90, 600, 3000, 100_000]),
            amount=rng.choice([-5.0, 0.0, 12.5]),
            passengers=rng.choice([None, 0.0, 1.0, 4.0]),
            vendor=rng.choice([1, 2]),
            route=(rng.randrange(4), rng.randrange(4)),
        )
        for _ in range(400)
    ]


@pytest.fixture
def trips(spark, rows, many_partitions):
    return make_trips_df(spark, rows)


def test_daily_peaks_include_trips_started_before_period(rows, trips):
    def count_active_trips(instant):
        return sum(row[PICKUP] <= instant < row[DROPOFF] for row in rows)

    expected = []
    for midnight in MIDNIGHTS:
        pickups = [
            row[PICKUP] for row in rows if midnight <= row[PICKUP] < midnight + DAY
        ]
        peak_at = max(sorted([midnight, *pickups]), key=count_active_trips)
        expected.append((midnight.date(), count_active_trips(peak_at), peak_at))

    assert collect_tuples(fleet_load.daily_peaks(trips, LEAP_FEBRUARY)) == expected


def test_hourly_occupancy_splits_trips_across_hours_within_period(rows, trips):
    expected = []
    for start in (midnight + n * HOUR for midnight in MIDNIGHTS for n in range(24)):
        overlaps = [
            (seconds, row[PASSENGERS])
            for row in rows
            for overlap in [min(row[DROPOFF], start + HOUR) - max(row[PICKUP], start)]
            if (seconds := overlap.total_seconds()) > 0
        ]
        non_null = [
            (seconds, passengers)
            for seconds, passengers in overlaps
            if passengers is not None
        ]
        weighted_mean = sum(s * passengers for s, passengers in non_null) / sum(
            s for s, _ in non_null
        )
        expected.append(
            (start, len(overlaps), sum(s for s, _ in overlaps), weighted_mean)
        )

    assert_same_rows(
        collect_tuples(fleet_load.hourly_occupancy(trips, LEAP_FEBRUARY)), expected
    )


def test_daily_series_truncates_rolling_window_at_period_start(rows, trips):
    def get_amounts(start_date, end_date):
        return [
            row[AMOUNT] for row in rows if start_date <= row[PICKUP].date() <= end_date
        ]

    expected = []
    for day in LEAP_FEBRUARY.days:
        day_amounts = get_amounts(day, day)
        window_amounts = get_amounts(max(day - 6 * DAY, LEAP_FEBRUARY.start), day)
        moving_averages = len(window_amounts) / min(day.day, 7), sum(
            window_amounts
        ) / len(window_amounts)
        expected.append(
            (day, len(day_amounts), float(sum(day_amounts)), *moving_averages)
        )

    assert_same_rows(
        collect_tuples(trends.daily_series(trips, LEAP_FEBRUARY)), expected
    )


def test_weekly_profile_normalizes_by_weekday_occurrences(rows, trips):
    pickups = [row[PICKUP] for row in rows if row[PICKUP].month == 2]
    counts = Counter((pickup.isoweekday(), pickup.hour) for pickup in pickups)

    profile = trends.weekly_profile(trips, LEAP_FEBRUARY).drop(
        "average_passenger_count"
    )

    assert collect_tuples(profile) == [
        (day, hour, counts[day, hour], counts[day, hour] / (5 if day == 4 else 4))
        for day in range(1, 8)
        for hour in range(24)
    ]


@pytest.mark.parametrize("hours", [1, 7])
def test_reporting_gaps_strictly_exceed_threshold(rows, trips, hours):
    pickups = sorted({(row[VENDOR], row[PICKUP]) for row in rows})

    assert collect_tuples(reporting_gaps(trips, hours)) == [
        (vendor, start, end, (end - start).total_seconds())
        for (vendor, start), (next_vendor, end) in zip(pickups, pickups[1:])
        if vendor == next_vendor and end - start > hours * HOUR
    ]


def test_busiest_routes_breaks_ties_by_zone_id(spark, rows, trips):
    counts = Counter(
        tuple(row[column] for column in ROUTE_COLUMNS)
        for row in rows
        if row[PICKUP].month == 1
    )
    zone_lookup_df = create_small_df(
        spark, [(0, "Harbour")], {"LocationID": "bigint", "zone_name": "string"}
    )

    ranked_df = zones.busiest_routes(trips, zone_lookup_df, per_month=9)

    january_df = ranked_df.filter(ranked_df[MONTH] == date(2024, 1, 1))
    assert collect_tuples(january_df, "route_rank", *ROUTE_COLUMNS, "pickup_zone") == [
        (rank, *route, "Harbour" if route[0] == 0 else None)
        for rank, route in enumerate(
            sorted(counts, key=lambda r: (-counts[r], r))[:9], start=1
        )
    ]
