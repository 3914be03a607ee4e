"""Test that streams produce the same tables regardless of arrival order, restarts and crashes."""

import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from meterlake import (
    Folder,
    Layers,
    MissingColumnsError,
    Period,
    PublishError,
    filesystem,
    full_refresh,
    monthly_files,
    valid_trips,
)
from meterlake.schema import INGESTED_AT, SILVER_SCHEMA, TRIP_SCHEMA, VENDOR
from meterlake.sources.feed import FEED_SCHEMA, parse_messages
from meterlake.sources.listing import LISTING_SCHEMA
from meterlake.sources.streams import stream_feed, stream_landing, stream_parquet
from meterlake.statements import load_statement
from meterlake.streaming import (
    arrivals,
    demand,
    lateness,
    messages,
    queries,
    runs,
    shifts,
)
from meterlake.streaming.layers import (
    run_landing_pipeline,
    ingest_silver,
    maintain_gold,
)
from meterlake.streaming.meters import FeedTables
from meterlake.streaming.runs import StreamRun, await_streams
from tests.landing_folder import write_part_file, append_month_trips, month_path
from tests.support import assert_matches_sql, assert_same_rows, trip, collect_tuples


@pytest.fixture
def run(tmp_path):
    return StreamRun(str(tmp_path / "checkpoint"))


@pytest.fixture
def crash(monkeypatch):
    """Return a helper that crashes a job after a batch is written but before Spark commits it."""

    def run_until_crash(job, target=Folder, attr_name="replace_partitions"):
        original_write = getattr(target, attr_name)

        def write_then_fail(*args):
            original_write(*args)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch:
            patch.setattr(target, attr_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job()

    return run_until_crash


@pytest.fixture
def in_three_deliveries(spark, odd_dir, tmp_path, crash):
    """Return a helper that streams a table's rows to a job in three randomly ordered batches.

    The job stops after each batch, and crashes once before completing each of the first two.
    """

    def run_in_batches(table_name, start_stream):
        table = pq.read_table(Path(odd_dir) / f"{table_name}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
        input_dir = tmp_path / "inbox"
        schema = FEED_SCHEMA if table_name == "trip_feed" else LISTING_SCHEMA

        def run_job():
            await_streams(start_stream(stream_parquet(spark, str(input_dir), schema)))

        for batch_index in range(3):
            write_part_file(input_dir, table.take(shuffled_indices[batch_index::3]))
            if batch_index < 2:
                crash(run_job)
            run_job()

    return run_in_batches


def test_streamed_silver_matches_full_refresh(spark, any_dir):
    silver = queries.stream_silver_ingest(spark, any_dir)
    expected_sql = (
        f"SELECT * EXCLUDE (ingested_at) FROM ({load_statement('plans/silver_trips')})"
    )

    assert silver.dtypes == list(SILVER_SCHEMA.items())
    assert_matches_sql(
        silver.dropna(subset=INGESTED_AT).drop(INGESTED_AT), expected_sql, any_dir
    )


@pytest.fixture
def streamed(tmp_path):
    return Layers.in_folder(str(tmp_path / "streamed"), partitioned=True)


def test_loads_new_months_and_part_files_into_silver_and_gold_exactly_once(
    spark, landing, tmp_path, streamed, run, crash
):
    files = monthly_files(landing)

    def load_silver(source_files=files):
        return ingest_silver(
            spark, source_files, streamed.silver, run.part("silver").checkpoint
        )

    def update_gold():
        maintain_gold(spark, streamed, run.part("gold").checkpoint)

    assert load_silver(files[2:]) == files[2:]
    update_gold()
    unchanged_files = {
        f for f in streamed.read_monthly_gold(spark).inputFiles() if "2023-03" in f
    }
    late_file = append_month_trips(
        landing, 5, [trip(amount=4.0, passengers=2.0), trip("2023-05-02 00:00")]
    )
    old_timestamp = datetime(2020, 1, 1).timestamp()
    os.utime(late_file, (old_timestamp, old_timestamp))
    crash(load_silver, filesystem, "move_entries")
    assert load_silver() == [*files[:2], files[4]]
    crash(update_gold)
    update_gold()

    refreshed = Layers.in_folder(str(tmp_path / "refreshed"))
    full_refresh(spark, files, refreshed)
    for read in (Layers.read_silver, Layers.read_monthly_gold, Layers.read_hourly_gold):
        actual_df, expected_df = (
            read(layers, spark).drop(INGESTED_AT) for layers in (streamed, refreshed)
        )
        assert_same_rows(collect_tuples(actual_df), collect_tuples(expected_df))
    assert unchanged_files and unchanged_files <= set(
        streamed.read_monthly_gold(spark).inputFiles()
    )


def test_missing_column_fails_before_any_stream_starts(spark, landing, streamed, run):
    write_part_file(month_path(landing, 6), pa.table({VENDOR: [1]}))
    files = monthly_files(landing, Period.of("2023-05", "2023-06"))

    with pytest.raises(MissingColumnsError):
        ingest_silver(spark, files, streamed.silver, run.checkpoint)

    assert spark.streams.active == [] and not Path(streamed.silver.path).exists()


def test_rejects_table_with_rows_not_tracked_by_checkpoint(
    spark, landing, tmp_path, streamed, run
):
    may_files = monthly_files(landing)[-1:]
    other_checkpoint = str(tmp_path / "another")
    assert list(run_landing_pipeline(spark, may_files, streamed, run)) == [may_files]

    with pytest.raises(PublishError, match="does not know of"):
        ingest_silver(spark, may_files, streamed.silver, other_checkpoint)
    with pytest.raises(PublishError, match="does not know of"):
        maintain_gold(spark, streamed, other_checkpoint)
    full_refresh(spark, may_files, streamed)
    with pytest.raises(PublishError, match="refreshed as a whole"):
        ingest_silver(spark, may_files, streamed.silver, run.part("silver").checkpoint)


def test_interval_job_discovers_new_months_and_part_files(spark, tmp_path, streamed):
    input_dir = tmp_path / "inbox"
    interval_run = StreamRun(str(tmp_path / "run"), every="10 milliseconds")
    files = monthly_files(str(input_dir))
    loads = run_landing_pipeline(spark, files, streamed, interval_run)

    assert next(loads) == []
    for _ in range(2):
        append_month_trips(input_dir, 5, [trip()])
        assert next(loads) == files[4:]

    assert next(loads) == []
    assert collect_tuples(streamed.read_hourly_gold(spark)) == [(8, 1.0, 2, 0)]


def test_late_trip_updates_sliding_windows_after_crash(
    spark, landing, tmp_path, run, crash
):
    table = demand.get_quarter_hour_table(str(tmp_path / "table"))

    def run_job():
        (january_df,) = stream_landing(spark, monthly_files(landing)[:1])
        await_streams(
            run.upsert(demand.aggregate_by_quarter_hour(valid_trips(january_df)), table)
        )

    run_job()
    append_month_trips(landing, 1, [trip("2023-01-10 07:44:59", amount=-4.0)])
    crash(run_job)
    run_job()

    windows = collect_tuples(demand.sliding_hours(table.read(spark)))
    assert [(f"{start:%H:%M}", *metrics) for start, _, _, *metrics in windows] == [
        ("06:45", 1, 1, -4.0),
        ("07:00", 1, 1, -4.0),
        ("07:15", 2, 1, 3.0),
        ("07:30", 2, 1, 3.0),
        ("07:45", 1, 0, 10.0),
        ("08:00", 1, 0, 10.0),
    ]


def test_folder_readiness(spark, odd_dir, tmp_path, run, in_three_deliveries):
    path = str(tmp_path / "table")

    def start_stream(listing_df):
        return arrivals.log_readiness(arrivals.folder_readiness(listing_df), path, run)

    in_three_deliveries("landing_files", start_stream)

    readiness_df = arrivals.read_readiness(spark, path)
    assert_matches_sql(
        readiness_df, load_statement("streaming/folder_readiness"), odd_dir
    )


def test_routes_each_message_to_one_table_exactly_once(
    spark, odd_dir, tmp_path, run, in_three_deliveries
):
    tables = messages.MessageTables(
        str(tmp_path / "silver"), str(tmp_path / "quarantine")
    )

    def start_stream(feed_df):
        return messages.route_messages(parse_messages(feed_df), tables, run)

    in_three_deliveries("trip_feed", start_stream)

    silver = tables.read_silver(spark)
    quarantine = tables.read_quarantine(spark)
    combined_df = silver.union(quarantine.drop("payload"))
    routed_df = combined_df.select("message_id", "trip_id", *TRIP_SCHEMA, "status")
    source_df = spark.read.parquet(f"{odd_dir}/trip_feed.parquet")
    assert_matches_sql(routed_df, load_statement("streaming/message_statuses"), odd_dir)
    assert set(collect_tuples(silver, "status")) == {("accepted",), ("withdrawal",)}
    assert set(collect_tuples(quarantine, "status")) == {("malformed",), ("rejected",)}
    assert (
        quarantine.join(source_df, ["message_id", "payload"], "left_anti").count() == 0
    )


@pytest.mark.parametrize(
    ("expected", "changes_of", "table_at", "result_of"),
    [
        ("current_trips", messages.trip_changes, messages.current_trips_table, None),
        ("report_lateness", lateness.report_lateness, lateness.lateness_table, None),
        ("cab_shifts", shifts.cab_slots, shifts.cab_slots_table, shifts.shifts_of),
    ],
)
def test_feed_upserts_match_reference_sql(
    spark,
    odd_dir,
    tmp_path,
    run,
    in_three_deliveries,
    expected,
    changes_of,
    table_at,
    result_of,
):
    table = table_at(str(tmp_path / "table"))

    in_three_deliveries(
        "trip_feed", lambda df: run.upsert(changes_of(parse_messages(df)), table)
    )

    actual_df = result_of(table.read(spark)) if result_of else table.read(spark)
    assert_matches_sql(actual_df, load_statement(f"streaming/{expected}"), odd_dir)


def test_upsert_rewrites_few_trips_for_small_batch_and_rejects_changed_settings(
    spark, data_root, tmp_path, run
):
    source_messages = pq.read_table(data_root / "sf0.1" / "trip_feed.parquet").sort_by(
        "received_at"
    )
    input_dir = tmp_path / "inbox"
    table = FeedTables(str(tmp_path / "feed")).current_trips

    def upsert(job=run, into=table):
        changes_df = messages.trip_changes(
            parse_messages(stream_feed(spark, str(input_dir)))
        )
        await_streams(job.upsert(changes_df, into))
        return set(table.read(spark).inputFiles())

    write_part_file(input_dir, source_messages.slice(0, len(source_messages) - 50))
    initial_files = upsert()
    write_part_file(input_dir, source_messages.slice(len(source_messages) - 50))
    rewritten_files = upsert() - initial_files

    assert (
        0 < spark.read.parquet(*rewritten_files).count() < table.read(spark).count() / 2
    )
    with pytest.raises(PublishError, match="does not know of"):
        upsert(job=StreamRun(str(tmp_path / "another")))
    with pytest.raises(PublishError, match="buckets of width 10"):
        upsert(into=messages.current_trips_table(table.path, 10))


def test_stateful_stream_requires_explicit_partition_count_on_cluster(
    spark, tmp_path, run, monkeypatch
):
    monkeypatch.setattr(runs, "runs_in_one_process", lambda _: False)
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    readiness_df = arrivals.folder_readiness(
        stream_parquet(session, str(tmp_path), LISTING_SCHEMA)
    )

    with pytest.raises(PublishError, match="Set spark.sql.shuffle.partitions"):
        arrivals.log_readiness(readiness_df, str(tmp_path / "table"), run)


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_cab_shifts,
        queries.stream_feed_lateness,
        queries.stream_feed_to_silver,
        queries.stream_feed_upsert,
        queries.stream_landing_readiness,
        queries.stream_provisional_gold,
        queries.stream_sliding_demand,
    ],
)
def test_builtin_query_runs_on_cluster_without_shuffle_partitions_config(
    spark, tiny_dir, monkeypatch, query
):
    expected = collect_tuples(query(spark, tiny_dir))
    monkeypatch.setattr(runs, "runs_in_one_process", lambda _: False)
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")

    assert_same_rows(collect_tuples(query(session, tiny_dir)), expected)
    assert session.conf.get("spark.sql.shuffle.partitions", None) is None


@pytest.mark.parametrize(("setting", "expected"), [(None, 3), ("2", 2)])
def test_uses_run_state_partitions_unless_session_overrides(
    spark, tiny_dir, tmp_path, setting, expected
):
    session = spark.newSession()
    session.conf.unset("spark.sql.shuffle.partitions")
    if setting:
        session.conf.set("spark.sql.shuffle.partitions", setting)
    listing_df = stream_parquet(
        session, f"{tiny_dir}/landing_files.parquet", LISTING_SCHEMA
    )
    run = StreamRun(str(tmp_path / "checkpoint"), state_partitions=3)

    await_streams(
        arrivals.log_readiness(
            arrivals.folder_readiness(listing_df), str(tmp_path / "log"), run
        )
    )

    assert len(list(tmp_path.glob("checkpoint/state/0/[0-9]*"))) == expected
