"""Tests that an incremental refresh matches a full refresh without unnecessary rewrites."""

from dataclasses import replace
from datetime import date

import pytest

from meterlake import (
    Folder,
    Layers,
    MissingFilesError,
    Period,
    PublishError,
    full_refresh,
    monthly_files,
    refresh_changed,
)
from meterlake.plans import corrections
from meterlake.plans.upkeep import roll_back
from meterlake.schema import AMOUNT, INGESTED_AT, MONTH, VENDOR
from tests.landing_folder import append_month_trips
from tests.support import trip, collect_tuples


@pytest.fixture
def layers(make_layers):
    return make_layers(partitioned=True)


@pytest.fixture
def update(spark, layers, tmp_path):
    """Return a function that runs an incremental refresh and lists the reloaded month numbers."""

    def run_refresh(files, **options):
        gold_df = refresh_changed(
            spark, files, layers, Folder(str(tmp_path / "log")), **options
        )
        return [
            month.month
            for (month,) in collect_tuples(gold_df.filter("reloaded"), MONTH)
        ]

    return run_refresh


@pytest.fixture
def assert_like_full_refresh(spark, layers, tmp_path):
    def assert_layers_match(files):
        expected_layers = Layers.in_folder(str(tmp_path / "whole"))
        full_refresh(spark, files, expected_layers)
        for read in (
            Layers.read_silver,
            Layers.read_monthly_gold,
            Layers.read_hourly_gold,
        ):
            actual_df, expected_df = (
                read(lake, spark).drop(INGESTED_AT)
                for lake in (layers, expected_layers)
            )
            assert collect_tuples(actual_df) == collect_tuples(expected_df)

    return assert_layers_match


def test_only_new_and_changed_months_are_rewritten(
    spark, landing, layers, update, assert_like_full_refresh
):
    def list_january_files():
        january_df = layers.read_silver(spark).filter(f"{MONTH} = DATE '2023-01-01'")
        return collect_tuples(january_df.selectExpr("input_file_name()"))

    files = monthly_files(landing)
    assert update(files[:4]) == [1, 2, 3, 4]
    original_january_files = list_january_files()
    assert update(files[:4]) == []

    append_month_trips(landing, 2, [trip("2023-02-28 23:59", amount=7.0)])
    files[2] = replace(files[2], columns={AMOUNT: VENDOR})
    assert update(files) == [2, 3, 5]

    assert list_january_files() == original_january_files
    assert_like_full_refresh(files)


def test_months_without_source_file_or_valid_trips_are_deleted(
    landing, update, assert_like_full_refresh
):
    january, *files, may = monthly_files(landing)
    update([january, *files, may])

    files.append(replace(may, path=january.path))

    assert update(files) == []
    assert_like_full_refresh(files)


def test_changing_hourly_month_updates_only_hourly_gold(spark, landing, layers, update):
    files = monthly_files(landing)[-2:]
    update(files)

    assert update(files, hourly_month=date(2023, 4, 30)) == []
    assert collect_tuples(layers.read_hourly_gold(spark)) == [(8, 1.0, 1, 0)]
    assert update(files) == []
    assert collect_tuples(layers.read_hourly_gold(spark)) == [(8, 1.0, 3, 1)]


def test_next_run_recovers_from_crash_after_silver_write(
    landing, update, assert_like_full_refresh, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    files = monthly_files(landing)[-2:]
    update(files)
    append_month_trips(landing, 5, [trip("2023-05-02 03:00")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(corrections, "upsert_monthly_gold", simulate_crash)
        update(files)

    assert update(files) == [5]
    assert_like_full_refresh(files)


def test_months_modified_by_another_job_are_reloaded(
    spark, landing, layers, update, assert_like_full_refresh
):
    files = monthly_files(landing)
    update(files[2:])

    full_refresh(spark, [files[0], files[4]], layers)

    assert update(files[2:]) == [3, 4, 5]
    assert_like_full_refresh(files[2:])


@pytest.mark.parametrize("make_layers", ["catalog"], indirect=True)
def test_rolled_back_months_are_reloaded(
    spark, landing, layers, update, assert_like_full_refresh
):
    files = monthly_files(landing)[-2:]
    full_refresh(spark, files[:1], layers)
    update(files)

    roll_back(spark, layers)

    assert update(files) == [4, 5]
    assert_like_full_refresh(files)


def test_missing_files_and_unpartitioned_layers_fail_before_any_write(
    spark, landing, tmp_path
):
    lake = tmp_path / "lake"
    log = Folder(str(tmp_path / "log"))
    files = monthly_files(landing, Period.of(date(2023, 5, 1), date(2023, 6, 1)))

    with pytest.raises(MissingFilesError, match="2023-06"):
        refresh_changed(
            spark, files, Layers.in_folder(str(lake), partitioned=True), log
        )
    with pytest.raises(PublishError, match="partitioned by pickup_month"):
        refresh_changed(spark, files[:1], Layers.in_folder(str(lake)), log)

    assert not lake.exists()
