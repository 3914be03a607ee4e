"""Tests for the physical plan properties that the jobs need to scale to large tables."""

import re

import pytest

from meterlake import (
    as_silver,
    full_refresh,
    hourly_passengers,
    monthly_amount,
    monthly_files,
)
from meterlake.analytics import queries as analytics
from meterlake.plans.copies import distinct_trips
from meterlake.quality import queries as quality
from meterlake.sources.feed import is_valid_change, parse_messages
from meterlake.sources.tables import load_resent_trips, load_trips, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def steps(plan):
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def extract_plan_details(plan, label):
    return re.findall(rf"^{label}: (.*)$", plan, re.MULTILINE)


def test_silver_prunes_columns_and_pushes_down_filters_without_shuffle(
    spark, tiny_dir, plan_of
):
    plan = plan_of(as_silver(load_trips(spark, tiny_dir)))

    assert "Exchange" not in steps(plan)
    assert [
        schema.count(":") for schema in extract_plan_details(plan, "ReadSchema")
    ] == [5] * 5
    for month, pushed_filters in enumerate(
        extract_plan_details(plan, "PushedFilters"), start=1
    ):
        assert (
            f"GreaterThanOrEqual(tpep_pickup_datetime,2023-0{month}-01"
            in pushed_filters
        )
        assert f"LessThan(tpep_pickup_datetime,2023-0{month + 1}-01" in pushed_filters


def test_monthly_gold_shuffles_once_and_prunes_passenger_count(
    spark, tiny_dir, plan_of
):
    plan = plan_of(monthly_amount(load_trips(spark, tiny_dir)))

    assert steps(plan).count("Exchange") == 1
    assert "passenger_count" not in plan


def test_hourly_gold_from_landing_scans_single_month(spark, tiny_dir, plan_of):
    (scan_location,) = extract_plan_details(
        plan_of(hourly_passengers(load_trips(spark, tiny_dir))), "Location"
    )

    assert "trips_2023_05" in scan_location


def test_hourly_gold_from_silver_prunes_to_single_partition(
    spark, landing, make_layers, plan_of
):
    layers = make_layers(partitioned=True)
    full_refresh(spark, monthly_files(landing), layers)

    (filters,) = extract_plan_details(
        plan_of(hourly_passengers(layers.read_silver(spark))), "PartitionFilters"
    )

    assert "= 2023-05-01" in filters


@pytest.mark.parametrize(
    "report",
    [
        analytics.daily_moving_average,
        analytics.gold_cube,
        analytics.monthly_trend,
        analytics.occupied_time_by_hour,
        analytics.passenger_count_shares,
        analytics.peak_concurrent_trips,
        analytics.top_routes_by_month,
        analytics.weekday_hour_demand,
        analytics.approx_amount_quantiles,
        analytics.approx_frequent_amounts,
        quality.fare_component_check,
        quality.landing_column_profile,
        quality.landing_expectations,
        quality.stray_pickups_by_month,
        quality.vendor_reporting_gaps,
    ],
)
def test_reports_partially_aggregate_before_shuffle(spark, tiny_dir, plan_of, report):
    operators = steps(plan_of(report(spark, tiny_dir)))

    assert operators[operators.index("Exchange") - 1].endswith("HashAggregate")
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        operators
    )


def test_peak_concurrency_shuffles_instants_only_for_candidate_minutes(
    spark, tiny_dir, plan_of
):
    plan = plan_of(analytics.peak_concurrent_trips(spark, tiny_dir))

    shuffles_by_instant = re.findall(r"hashpartitioning\([^)]*instant[^)]*\)", plan)
    assert len(shuffles_by_instant) == 1 and "before" in shuffles_by_instant[0]


def test_deduplication_shuffles_once_without_sorting(spark, tiny_dir, plan_of):
    file_names = [file.name for file in monthly_files(tiny_dir)]

    operators = steps(
        plan_of(distinct_trips(as_silver(load_trips(spark, tiny_dir)), file_names))
    )

    assert operators.count("Exchange") == 1 and not {"Sort", "SortAggregate"} & set(
        operators
    )


def test_downstream_filters_do_not_duplicate_json_or_timestamp_parsing(
    spark, tiny_dir, plan_of
):
    messages = parse_messages(read_table(spark, tiny_dir, "trip_feed")).filter(
        is_valid_change()
    )

    assert plan_of(messages).count("from_json(") == 1
    assert (
        plan_of(load_resent_trips(spark, tiny_dir)).count("as timestamp_ntz) END") == 2
    )
