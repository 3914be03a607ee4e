"""Tests for month corrections, late-arriving trips and datasets derived from Silver."""

import logging
import math
from datetime import date

import pytest

from meterlake import (
    Folder,
    Layers,
    PublishError,
    full_refresh,
    monthly_files,
    valid_trips,
)
from meterlake.plans import copies, corrections
from meterlake.plans.queries import sampled_monthly_amount
from meterlake.schema import (
    AMOUNT,
    MONTH,
    PASSENGERS,
    PICKUP,
    SILVER_SCHEMA,
    SOURCE_FILE,
    TRIP_SCHEMA,
)
from meterlake.session import session_settings, create_small_df
from meterlake.sources.deliveries import parse_deliveries, warn_of_undated_files
from meterlake.sources.landing import ROW_POSITION
from meterlake.sources.tables import load_trips
from tests.landing_folder import append_month_trips
from tests.odd_tables import NAN
from tests.support import assert_same_rows, select, trip, collect_tuples


def deliveries(spark, trips_by_file_suffix):
    """Build a string-typed trips DataFrame, using each key as the source file's month suffix."""
    rows = [
        (f"yellow_tripdata_{suffix}.parquet", *(str(row[name]) for name in TRIP_SCHEMA))
        for suffix, trips in trips_by_file_suffix.items()
        for row in trips
    ]
    return create_small_df(
        spark, rows, dict.fromkeys([SOURCE_FILE, *TRIP_SCHEMA], "string")
    )


@pytest.fixture
def resent(spark):
    """Return valid trips from a corrected May file, a new June file and an all-invalid March file."""
    files = {
        "2023-05": [trip("2023-05-10 09:00", amount=6.0, passengers=3.0)] * 2,
        "2023-06": [trip("2023-06-01 00:00", amount=-1.0)],
        "2023-03": [trip()],
    }
    return valid_trips(parse_deliveries(deliveries(spark, files)))


def test_replace_months_overwrites_only_resent_months_in_all_layers(
    spark, landing, make_layers, resent
):
    layers = make_layers(partitioned=True)
    full_refresh(spark, monthly_files(landing), layers)

    def list_files_before_may():
        before_may_df = layers.read_silver(spark).filter(f"{MONTH} < DATE '2023-05-01'")
        return collect_tuples(before_may_df.selectExpr("input_file_name()"))

    original_files = list_files_before_may()
    for june_status in ("inserted", "updated"):
        changes = collect_tuples(corrections.replace_months(resent, layers))

        assert changes[:4] == [
            (date(2023, m, 1), 10.0 * m, 1, 0, "kept") for m in range(1, 5)
        ]
        assert changes[4] == (date(2023, 5, 1), 6.0, 2, 0, "updated")
        assert changes[5] == (date(2023, 6, 1), -1.0, 1, 1, june_status)
        assert layers.read_silver(spark).count() == 7
        assert collect_tuples(layers.read_hourly_gold(spark)) == [(9, 3.0, 2, 0)]
        assert list_files_before_may() == original_files


def test_replace_months_rejects_unpartitioned_layers(tmp_path, resent):
    with pytest.raises(PublishError, match="partitioned by pickup_month"):
        corrections.replace_months(resent, Layers.in_folder(str(tmp_path)))


def test_replace_months_rejects_unpublished_layers(tmp_path, resent):
    with pytest.raises(PublishError, match="not published"):
        corrections.replace_months(
            resent, Layers.in_folder(str(tmp_path), partitioned=True)
        )

    assert list(tmp_path.iterdir()) == []


def test_month_diff_ignores_unchanged_rows_and_detects_dropped_duplicates(resent):
    assert corrections.month_diff(resent, resent).count() == 0

    diff_df = corrections.month_diff(resent, resent.distinct())
    assert collect_tuples(diff_df, AMOUNT, "old_count", "new_count") == [(6.0, 2, 1)]


def test_files_without_valid_month_are_logged_and_skipped(spark, caplog):
    deliveries_df = deliveries(
        spark, {suffix: [trip()] for suffix in ("2023-05", "2023-13", "final")}
    )

    with caplog.at_level(logging.WARNING, "meterlake"):
        warn_of_undated_files(deliveries_df)

    assert parse_deliveries(deliveries_df).count() == 1
    assert (
        "2023-13" in caplog.text
        and "final" in caplog.text
        and "2023-05" not in caplog.text
    )


@pytest.mark.parametrize("partitioned", [False, True])
def test_late_trips_are_merged_once(spark, landing, make_layers, partitioned):
    late_trip = trip("2023-01-31 23:00", amount=NAN, passengers=None)
    existing_trip = trip("2023-01-15 12:00", amount=NAN, passengers=None)
    append_month_trips(landing, 1, [existing_trip, existing_trip])
    append_month_trips(landing, 3, [late_trip, existing_trip, trip("2022-12-31 23:00")])
    append_month_trips(
        landing, 2, [late_trip, late_trip, trip("2023-01-31 22:00", vendor=None)]
    )
    layers = make_layers(partitioned=partitioned)
    files = monthly_files(landing)
    full_refresh(spark, files, layers)

    recovered_df = corrections.merge_late_trips(spark, files, layers.silver)

    assert_same_rows(
        collect_tuples(recovered_df, AMOUNT, MONTH, SOURCE_FILE),
        [
            (NAN, date(2023, 1, 1), files[1].name),
            (20.0, date(2023, 4, 1), files[4].name),
        ],
    )
    assert corrections.merge_late_trips(spark, files, layers.silver).count() == 0
    assert layers.read_silver(spark).count() == 9 + 2


def test_publish_distinct_keeps_earliest_ingested_record(spark, landing, tmp_path):
    layers = Layers.in_folder(str(tmp_path / "lake"))
    full_refresh(spark, monthly_files(landing), layers)
    silver_df = layers.read_silver(spark)
    reloaded_df = silver_df.selectExpr(
        *list(SILVER_SCHEMA)[:-2],
        "'again' AS source_file",
        "ingested_at + INTERVAL 1 DAY AS ingested_at",
    )
    target = Folder(str(tmp_path / "copy"))

    summary_df = copies.publish_distinct(reloaded_df.union(silver_df), target)

    assert target.read(spark).dtypes == list(SILVER_SCHEMA.items())
    assert collect_tuples(target.read(spark)) == collect_tuples(silver_df)
    assert collect_tuples(summary_df)[-1] == (date(2023, 5, 1), 6, 3, 3, 2, 4.0, 4.0)


def test_double_overflow_is_parsed_as_null(spark):
    deliveries_df = deliveries(
        spark, {"2023-05": [trip(amount="1e999"), trip(passengers="-1e999")]}
    )

    assert collect_tuples(
        valid_trips(parse_deliveries(deliveries_df)), PASSENGERS, AMOUNT
    ) == [(None, 10.0)]


def test_sample_estimates_are_within_sampling_error(spark, any_dir):
    exact_stats = select(
        """SELECT count(*) n, avg(total_amount) mean, stddev_pop(total_amount) deviation
           FROM valid_trips WHERE isfinite(total_amount)
           GROUP BY pickup_month ORDER BY pickup_month""",
        any_dir,
    )
    estimates = sampled_monthly_amount(spark, any_dir).orderBy(MONTH).collect()

    for estimate, exact in zip(estimates, exact_stats.itertuples(), strict=True):
        assert estimate.trip_count == exact.n
        assert abs(estimate.sample_count - exact.n / 10) <= 3 + 1.5 * math.sqrt(exact.n)
        error = abs(estimate.estimated_average - exact.mean)
        assert error <= 6 * exact.deviation / math.sqrt(exact.n / 10)


def test_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    def collect_sample(seed, partitions):
        trips_df = load_trips(spark, sample_dir, ROW_POSITION).repartition(partitions)
        return collect_tuples(copies.sample_trips(trips_df, 0.1, seed), PICKUP, AMOUNT)

    baseline = collect_sample(seed=1, partitions=2)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "32k"}):
        assert collect_sample(seed=1, partitions=7) == baseline
    assert (
        len(set(collect_sample(seed=2, partitions=2)) & set(baseline))
        < len(baseline) / 5
    )
