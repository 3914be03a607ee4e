"""Tests for the Gold aggregates and their display formatting."""

from datetime import date

from meterlake import hourly_passengers, monthly_amount
from meterlake.operators.presentation import format_hourly_gold, format_monthly_gold
from meterlake.schema import HOURLY_GOLD_SCHEMA, MONTHLY_GOLD_SCHEMA
from tests.odd_tables import NAN
from tests.support import assert_same_rows, trip, make_trips_df, collect_tuples


def test_monthly_average_includes_negatives_and_nan_affects_only_its_month(spark):
    trips = [
        trip(amount=10.0),
        trip(amount=-2.0),
        trip("2023-06-01 00:00", amount=20.0),
    ]
    trips += [trip("2023-08-01 00:00", amount=amount) for amount in (1.0, NAN)]
    gold_df = monthly_amount(make_trips_df(spark, trips))

    assert gold_df.dtypes == list(MONTHLY_GOLD_SCHEMA.items())
    assert_same_rows(
        collect_tuples(gold_df),
        [
            (date(2023, 5, 1), 4.0, 2, 1),
            (date(2023, 6, 1), 20.0, 1, 0),
            (date(2023, 8, 1), NAN, 2, 0),
        ],
    )


def test_passenger_average_includes_zeros_and_excludes_nulls(spark):
    trips = [trip(passengers=count) for count in (None, 0.0, 2.0)]
    trips += [
        trip("2023-05-11 23:00", passengers=None),
        trip("2023-06-10 08:00", passengers=10.0),
    ]
    gold_df = hourly_passengers(make_trips_df(spark, trips))

    assert gold_df.dtypes == list(HOURLY_GOLD_SCHEMA.items())
    assert collect_tuples(gold_df) == [(8, 1.0, 3, 1), (23, None, 1, 1)]


def test_hourly_passengers_accepts_any_date_in_month(spark):
    trips_df = make_trips_df(spark, [trip(), trip("2023-06-10 09:00", passengers=10.0)])

    assert collect_tuples(hourly_passengers(trips_df, date(2023, 6, 30))) == [
        (9, 10.0, 1, 0)
    ]


def test_formatting_labels_buckets_and_rounds_half_away_from_zero(spark):
    rows = [trip(amount=-9.0, passengers=None), trip(amount=0.0, passengers=2.0)]
    trips_df = make_trips_df(spark, rows + [trip(amount=0.0)] * 6)

    assert collect_tuples(format_monthly_gold(monthly_amount(trips_df))) == [
        ("2023-05", -1.13, 8, 1, 12.5)
    ]
    assert collect_tuples(format_hourly_gold(hourly_passengers(trips_df))) == [
        ("08", 1.14, 8, 1, 12.5)
    ]
