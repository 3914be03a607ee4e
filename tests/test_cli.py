"""End-to-end CLI tests, from argument parsing to published tables."""

import json
import shutil
from pathlib import Path

import pytest

from meterlake import cli
from meterlake.registry import discover_queries
from meterlake.schema import PICKUP, SILVER_SCHEMA
from meterlake.sinks.published import read_published
from meterlake.statements import load_statement
from meterlake.streaming.meters import FeedTables
from meterlake.streaming.shifts import shifts_of
from tests.landing_folder import append_month_trips
from tests.support import assert_matches_sql, make_raw_df, trip, collect_tuples


@pytest.fixture
def command(spark, capsys):
    """Provide a CLI runner that asserts the exit `status` and returns stdout with spaces removed."""

    def run(*args, status=0):
        assert cli.run(spark, cli.build_parser().parse_args(map(str, args))) == status
        return capsys.readouterr().out.replace(" ", "")

    return run


@pytest.fixture
def folders(tmp_path):
    names = ("silver", "monthly-gold", "hourly-gold")
    return [f"--{name}-path={tmp_path / name}" for name in names]


def test_refresh_audit_reconcile_and_recover(
    spark, command, landing, folders, tmp_path
):
    source = f"--landing-path={landing}"

    assert command("audit", source, "--last-month=2023-06").count("missing") == 1
    assert "|1|1|20.0|2023-02-1008:00:00|" in command(
        "preview", source, "--month=2023-02"
    )
    report = command(
        "refresh", source, *folders, f"--quarantine-path={tmp_path / 'rejects'}"
    )
    assert "|yellow_trips|7|7|" in report
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 2
    assert "2023-05.parquet|5|1|0|1|3|3|" in command("reconcile", source, *folders)
    assert "|monthly_average_total_amount|5|8|" in command("recover", source, *folders)


def test_failed_precondition_logs_error_and_exits_with_status_one(
    command, landing, folders, caplog
):
    command(
        "silver",
        f"--landing-path={landing}",
        "--first-month=2022-12",
        *folders,
        status=1,
    )
    command("gold", *folders, status=1)

    assert "Missing landing files: yellow_tripdata_2022-12.parquet" in caplog.text
    assert "is not published" in caplog.text


def test_dashboard_reads_catalog_tables(command, landing):
    assert {"landing", "silver", "gold"} <= set(command("setup").split())
    command("silver", f"--landing-path={landing}", "--catalog=spark_catalog")
    command("gold", "--catalog=spark_catalog", "--hourly-month=2023-04")

    panels = command("dashboard")

    assert all(
        line in panels for line in ("|7|", "|2023-05|3|", "|2023-05|4.0|", "|8|1.0|")
    )


def test_resent_files_are_previewed_by_default_and_applied_with_accept(
    command, tiny_dir, folders
):
    table_args = [*folders, "--partitioned"]
    command(
        "refresh",
        f"--landing-path={tiny_dir}",
        "--stored-as=trips_%Y_%m.parquet",
        *table_args,
    )
    resent_args = ["resent", f"{tiny_dir}/resent_trips.parquet", *table_args]

    assert "|2023-02-" in command(*resent_args)
    assert command(*resent_args, "--accept").count("inserted") == 2
    assert "|2023-" not in command(*resent_args)


def test_stream_is_idempotent(command, landing, folders, tmp_path):
    may_args = [f"--landing-path={landing}", "--first-month=2023-05", *folders]
    for _ in range(2):
        command("stream", *may_args, f"--checkpoint={tmp_path / 'progress'}")

    assert "2023-05.parquet|5|1|0|1|3|3|" in command("reconcile", *may_args)


def test_stream_ingests_new_months_and_resumes_after_corrections(
    spark, command, folders, tmp_path
):
    inbox = tmp_path / "inbox"
    resent_path = str(tmp_path / "resent")
    common_args = [f"--landing-path={inbox}", "--first-month=2023-04", *folders]

    def run_stream():
        command("stream", *common_args, f"--checkpoint={tmp_path / 'progress'}")
        gold_df = read_published(spark, str(tmp_path / "monthly-gold"))
        return [
            (month.month, mean, trip_count)
            for month, mean, trip_count, _ in collect_tuples(gold_df)
        ]

    append_month_trips(inbox, 4, [trip("2023-04-01 08:00")])
    assert run_stream() == [(4, 10.0, 1)]
    append_month_trips(inbox, 5, [trip(), trip("2023-04-30 23:00", amount=20.0)])
    assert run_stream() == [(4, 10.0, 1), (5, 10.0, 1)]

    command("recover", *common_args, "--partitioned")
    corrected_df = make_raw_df(spark, [trip(amount=2.0)] * 2)
    corrected_df.selectExpr(
        "*", "'yellow_tripdata_2023-05.parquet' source_file"
    ).write.parquet(resent_path)
    command("resent", resent_path, "--accept", *folders, "--partitioned")
    append_month_trips(inbox, 5, [trip(amount=8.0)])
    assert run_stream() == [(4, 15.0, 2), (5, 4.0, 3)]


def test_previews_published_tables_and_writes_full_results(
    spark, command, landing, folders, tmp_path, caplog
):
    source = f"--landing-path={landing}"
    silver = f"--table={tmp_path / 'silver'}"
    command("refresh", source, *folders, "--partitioned", "--format=orc")

    assert "|" + "|".join(SILVER_SCHEMA) + "|" in command("preview", silver)
    for args, row_count in ((["preview", silver], 7), (["audit", source], 5)):
        output = tmp_path / args[0]
        command(*args, "--show=1", "--output", output)
        assert spark.read.parquet(str(output)).count() == row_count
        command(*args, "--output", output, status=1)
    command("preview", "--table=gold.nothing", status=1)
    assert "gold.nothing is not published" in caplog.text


def test_builtin_queries_do_not_modify_user_tables(command, landing, tiny_dir, caplog):
    command("setup")
    command("silver", f"--landing-path={landing}", "--catalog=spark_catalog")
    before = command("preview", "--table=silver.yellow_trips")

    command("query", "silver_compaction", tiny_dir)
    command("query", "silver_refresh_table", tiny_dir, status=1)

    assert "silver.yellow_trips, which it did not create" in caplog.text
    assert command("preview", "--table=silver.yellow_trips") == before


def test_build_star_and_history_commands(command, landing, tiny_dir, tmp_path):
    source = f"--landing-path={landing}"
    config_path = tmp_path / "tables.json"
    table_spec = {
        "name": "takings",
        "source": "valid_trips",
        "measures": {"sum": "sum(total_amount)"},
    }
    config_path.write_text(json.dumps({"tables": [table_spec]}))
    zones_path = f"{tiny_dir}/taxi_zones.parquet"
    history_path = tmp_path / "history"

    command("build", config_path, source, "--schema=default")
    assert "|112.0|" in command("preview", "--table=takings")
    assert (
        command("star", zones_path, source, f"--into={tmp_path}/star").count("08:10:00")
        == 7
    )
    assert "|2023-" in command(
        "history", history_path, f"--inbox={tiny_dir}/trip_feed.parquet"
    )
    assert "|2023-" not in command("history", history_path, "--as-of=2020-01-01")


def test_expectations_are_reported_and_enforced_in_strict_mode(
    command, landing, folders, caplog
):
    source = f"--landing-path={landing}"

    assert "2023-05.parquet|pickup_in_month|5|1|0.2|0.05|false|" in command(
        "check", source
    )
    command("refresh", source, *folders, "--strict", status=1)

    assert "Unmet expectations: yellow_tripdata_2023-05.parquet" in caplog.text


def test_update_compact_and_rollback(command, landing, tmp_path):
    source = f"--landing-path={landing}"
    table_args = [f"--table-location={tmp_path}/tables", "--partitioned"]
    update_args = ["update", source, *table_args, f"--load-log-path={tmp_path}/log"]

    assert command(*update_args, "--last-month=2023-04").count("true") == 4
    assert command(*update_args).count("true") == 1
    command("compact", *table_args)
    assert "|yellow_trips|3|3|" in command(
        "refresh", source, *table_args, "--first-month=2023-05"
    )
    assert "|yellow_trips|7|7|" in command("rollback", *table_args)


def test_refresh_loads_months_ingested_from_jdbc_and_api(
    spark, command, folders, tmp_path
):
    # Derby is embedded in the Spark JVM and opens no port; the API page is a local file.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:office;create=true"
    source = f"--landing-path={tmp_path}/landing"
    make_raw_df(spark, [trip("2023-04-02 08:00")] * 2).write.jdbc(
        url, "april", mode="overwrite"
    )
    (tmp_path / "1.json").write_text(json.dumps([trip()], default=str))

    command(
        "pull-database",
        url,
        "april",
        source,
        "--month=2023-04",
        f'--pickup-column="{PICKUP}"',
    )
    page_args = [tmp_path.as_uri() + "/{page}.json", "--last-page=1"]
    command("pull-api", *page_args, source, "--month=2023-05")

    assert "|yellow_trips|3|3|" in command(
        "refresh", source, *folders, "--first-month=2023-04"
    )


def test_feed_job_updates_all_tables(spark, command, tiny_dir, tmp_path):
    tables = FeedTables(str(tmp_path / "feed"))

    gold_output = command(
        "feed", f"{tiny_dir}/trip_feed.parquet", tables.root, f"--checkpoint={tmp_path}"
    )

    assert "|2023-06-01|" in gold_output
    assert tables.messages.read_quarantine(spark).count() > 0
    for df, statement_name in (
        (tables.current_trips.read(spark), "current_trips"),
        (tables.lateness.read(spark), "report_lateness"),
        (shifts_of(tables.cab_slots.read(spark)), "cab_shifts"),
    ):
        assert_matches_sql(df, load_statement(f"streaming/{statement_name}"), tiny_dir)


def test_watch_can_start_with_empty_inbox(command, tiny_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    watch_args = [
        "watch",
        inbox,
        tmp_path / "ready",
        f"--checkpoint={tmp_path}/progress",
    ]

    assert "true" not in command(*watch_args)
    shutil.copy(f"{tiny_dir}/landing_files.parquet", inbox)
    assert "|5|true|" in command(*watch_args)


def test_builtin_query_prints_or_writes_results(spark, command, tiny_dir, tmp_path):
    assert "|2023-05-01|" in command("query", "gold_monthly_amount", tiny_dir)

    command("query", "weekday_hour_demand", tiny_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 168


def test_every_builtin_query_has_a_docstring():
    assert all(query.__doc__ for query in discover_queries().values())


def test_every_command_and_query_is_documented():
    root = Path(__file__).parents[1]
    commands = [job.__name__.replace("_", "-") for job in cli.COMMANDS]

    for document, names in (
        ("README.md", commands),
        ("docs/queries.md", discover_queries()),
    ):
        text = (root / document).read_text()
        assert [name for name in names if f"`{name}`" not in text] == []
