"""Tests for the landing-to-Gold refresh, writing to both folders and catalog tables."""

import logging
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pytest

from meterlake import (
    Folder,
    Layers,
    MissingColumnsError,
    MissingFilesError,
    Period,
    ReconciliationError,
    create_layer_schemas,
    full_refresh,
    monthly_files,
    refresh_folders,
    refresh_gold,
    refresh_silver,
)
from meterlake.operators.presentation import trips_per_file
from meterlake.plans import dashboard
from meterlake.quality.reconciliation import reconcile
from meterlake.schema import SILVER_SCHEMA, VENDOR
from tests.landing_folder import write_part_file, append_month_trips, month_path
from tests.support import trip, collect_tuples

EXPECTED_MONTHLY_GOLD = [(date(2023, m, 1), 10.0 * m, 1, 0) for m in range(1, 5)] + [
    (date(2023, 5, 1), 4.0, 3, 1)
]
EXPECTED_REPORT = [
    ("may_hourly_average_passengers", 1, 3),
    ("monthly_average_total_amount", 5, 7),
    ("yellow_trips", 7, 7),
]


@pytest.mark.parametrize("partitioned", [False, True])
def test_full_refresh_is_idempotent(spark, landing, make_layers, partitioned):
    layers = make_layers(partitioned=partitioned)
    for _ in range(2):
        assert (
            collect_tuples(full_refresh(spark, monthly_files(landing), layers))
            == EXPECTED_REPORT
        )

    silver = layers.read_silver(spark)
    assert silver.dtypes == list(SILVER_SCHEMA.items())
    assert [row.trip_count for row in trips_per_file(silver).collect()] == [
        1,
        1,
        1,
        1,
        3,
    ]
    assert collect_tuples(layers.read_monthly_gold(spark)) == EXPECTED_MONTHLY_GOLD
    assert collect_tuples(layers.read_hourly_gold(spark)) == [(8, 1.0, 3, 1)]


def test_refresh_folders_logs_row_count_for_each_output_path(
    spark, landing, tmp_path, caplog
):
    paths = [str(tmp_path / name) for name in ("silver", "monthly", "hourly")]
    with caplog.at_level(logging.INFO, "meterlake"):
        report = refresh_folders(spark, landing + "/", *paths)

    assert collect_tuples(report) == EXPECTED_REPORT
    assert spark.read.parquet(paths[0]).dtypes == list(SILVER_SCHEMA.items())
    for count, path in zip((7, 5, 1), paths):
        assert f"{count} rows at {path}" in caplog.text


def test_refresh_with_shorter_period_removes_stale_months(spark, landing, make_layers):
    layers = make_layers(partitioned=True)
    full_refresh(spark, monthly_files(landing), layers)

    full_refresh(spark, monthly_files(landing, Period.of("2023-02", "2023-03")), layers)

    assert collect_tuples(layers.read_monthly_gold(spark)) == EXPECTED_MONTHLY_GOLD[1:3]
    assert layers.read_hourly_gold(spark).count() == 0


def test_failed_landing_validation_leaves_silver_unchanged(spark, landing, make_layers):
    layers = make_layers()
    refresh_silver(spark, monthly_files(landing), layers.silver)
    original_files = set(layers.read_silver(spark).inputFiles())
    files_through_july = monthly_files(landing, Period.of("2023-01", "2023-07"))

    with pytest.raises(
        MissingFilesError, match="2023-06.parquet, yellow_tripdata_2023-07"
    ):
        refresh_silver(spark, files_through_july, layers.silver)
    write_part_file(month_path(landing, 6), pa.table({VENDOR: [1]}))
    with pytest.raises(
        MissingColumnsError, match="columns: passenger_count, total_amount, tpep_d"
    ):
        refresh_silver(spark, files_through_july[:-1], layers.silver)

    assert set(layers.read_silver(spark).inputFiles()) == original_files
    assert layers.read_silver(spark).count() == 7


@pytest.mark.parametrize("partitioned", [False, True])
def test_failed_write_leaves_silver_unchanged(spark, landing, tmp_path, partitioned):
    layers = Layers.in_folder(str(tmp_path / "lake"), partitioned=partitioned)
    files = monthly_files(landing)
    full_refresh(spark, files, layers)
    original_rows = collect_tuples(layers.read_silver(spark))
    # Simulate a corrupt part file that is only detected after the write has started.
    part_file = append_month_trips(landing, 5, [])
    original_bytes = part_file.read_bytes()
    part_file.write_bytes(b"not parquet at all")

    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        full_refresh(spark, files, layers)
    assert collect_tuples(layers.read_silver(spark)) == original_rows
    refresh_gold(spark, layers)
    assert collect_tuples(layers.read_monthly_gold(spark)) == EXPECTED_MONTHLY_GOLD

    part_file.write_bytes(original_bytes)
    assert collect_tuples(full_refresh(spark, files, layers)) == EXPECTED_REPORT


def test_rejected_rows_are_quarantined(spark, landing, tmp_path):
    silver = Folder(str(tmp_path / "silver"))
    quarantine = Folder(str(tmp_path / "quarantine"))

    refresh_silver(spark, monthly_files(landing), silver, quarantine=quarantine)

    assert silver.read(spark).count() == 7
    assert collect_tuples(quarantine.read(spark), "reject_reason") == [
        ("null_vendor",),
        ("outside_month",),
    ]


def test_views_reflect_gold_refresh(spark, landing):
    create_layer_schemas(spark)
    layers = Layers.in_catalog()
    full_refresh(spark, monthly_files(landing), layers)
    dashboard.create_views(spark)
    assert dashboard.amount_by_month(spark).collect()[-1] == ("2023-05", 4.0)

    append_month_trips(
        landing, 5, [trip("2023-05-20 07:00", amount=1.0, passengers=4.0)]
    )
    full_refresh(spark, monthly_files(landing), layers)

    assert dashboard.total_trips(spark).collect() == [(8,)]
    assert dashboard.trips_by_month(spark).collect()[-1] == ("2023-05", 4)
    assert dashboard.amount_by_month(spark).collect()[-1] == ("2023-05", 3.25)
    assert dashboard.passengers_by_hour(spark).collect() == [(7, 4.0), (8, 1.0)]


def test_reconciliation_fails_when_layer_is_stale(spark, landing, tmp_path):
    layers = Layers.in_folder(str(tmp_path / "lake"))
    files = monthly_files(landing)
    full_refresh(spark, files, layers)
    assert collect_tuples(reconcile(spark, files, layers))[-1][1:] == (5, 1, 0, 1, 3, 3)
    with pytest.raises(ReconciliationError, match="2023-01"):
        reconcile(spark, files[1:], layers)

    append_month_trips(landing, 3, [trip("2023-03-01 00:00")])
    with pytest.raises(ReconciliationError, match="2023-03"):
        reconcile(spark, files, layers)
    refresh_silver(spark, files, layers.silver)
    with pytest.raises(ReconciliationError, match="2023-03"):
        reconcile(spark, files, layers)


def test_reconciliation_sums_monthly_counts_across_fleets(spark, landing, tmp_path):
    may_file = monthly_files(landing)[-1]
    layers = Layers.in_folder(str(tmp_path / "lake"))
    files = [may_file, replace(may_file, name="green")]
    full_refresh(spark, files, layers)

    assert (
        collect_tuples(reconcile(spark, files, layers), "silver_rows", "gold_trips")
        == [(3, 6)] * 2
    )
