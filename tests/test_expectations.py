"""Tests for data quality expectations and their enforcement during a Silver refresh."""

from dataclasses import replace

import pytest

from meterlake import (
    Folder,
    UnmetExpectationsError,
    monthly_files,
    refresh_silver,
    standard_expectations,
)
from meterlake.quality.expectations import check_expectations
from meterlake.sources.declarations import get_configured_expectations
from tests.landing_folder import append_month_trips
from tests.odd_tables import NAN
from tests.support import trip, collect_tuples


def test_refresh_fails_on_wrong_month_and_nan_amount(spark, landing, tmp_path):
    silver, (january, february, march, *_) = Folder(
        str(tmp_path / "out")
    ), monthly_files(landing)
    refresh_silver(
        spark, [january, february, march], silver, expectations=standard_expectations()
    )
    append_month_trips(landing, 3, [trip("2023-03-02 08:00", amount=NAN)])
    files = [january, replace(february, path=january.path), march]

    with pytest.raises(UnmetExpectationsError) as exc_info:
        refresh_silver(spark, files, silver, expectations=standard_expectations())

    assert exc_info.value.names == (
        f"{february.name} (pickup_in_month)",
        f"{march.name} (amount_finite)",
    )
    assert collect_tuples(silver.read(spark), "total_amount") == [
        (10.0,),
        (20.0,),
        (30.0,),
    ]


def test_failure_rate_at_threshold_passes_and_null_condition_fails(spark, landing):
    expectation_specs = [
        {"name": "aboard", "condition": "passenger_count > 0", "allowed_share": 0.4},
        {"name": "measured", "condition": "trip_distance > 0"},
    ]
    expectations = get_configured_expectations({"expectations": expectation_specs})

    report_df = check_expectations(spark, monthly_files(landing)[-1:], expectations)

    assert collect_tuples(report_df.drop("source_file")) == [
        ("aboard", 5, 2, 0.4, 0.4, True),
        ("measured", 5, 5, 1.0, 0.0, False),
    ]
