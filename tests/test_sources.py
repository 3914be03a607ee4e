"""Tests for source configs, folder listings, meter payload parsing, and JDBC and API sources."""

import io
import json
import random
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from urllib.error import HTTPError

import pyarrow.parquet as pq
import pytest

from meterlake import (
    LandingFile,
    MissingColumnsError,
    monthly_files,
    read_landing,
    valid_trips,
)
from meterlake.filesystem import touch
from meterlake.quality.files import audit_folder, schema_drift
from meterlake.schema import (
    AMOUNT,
    DROPOFF,
    PASSENGERS,
    PICKUP,
    SOURCE_FILE,
    TRIP_SCHEMA,
    VENDOR,
)
from meterlake.session import create_small_df
from meterlake.sources import external
from meterlake.sources.declarations import get_configured_files, load_source_config
from meterlake.sources.deliveries import warn_of_undated_files
from meterlake.sources.feed import ENVELOPE_SCHEMA, parse_messages
from meterlake.sources.listing import list_folder
from meterlake.sources.queries import landing_preview
from tests.support import assert_same_rows, make_raw_df, trip, collect_tuples

MAY = date(2023, 5, 1)

CSV_FLEET_YAML = """
sources:
  - name: o'hare_%Y-%m.csv
    first_month: 2023-05
    format: csv
    options: {header: true, sep: ";"}
    columns: {total_amount: paid.usd, tpep_pickup_datetime: from, tpep_dropoff_datetime: to}
"""


def test_configured_csv_source_is_loaded_with_column_mapping(spark, tmp_path):
    (tmp_path / "fleets.yaml").write_text(CSV_FLEET_YAML)
    (tmp_path / "o'hare_2023-05.csv").write_text(
        "VendorID;passenger_count;paid.usd;from;to\n"
        "3;;12.5;2023-05-10 08:00:00;2023-05-10 08:10:00\n"
        "3;1;free;2023-05-10 08:00:00;2023-05-10 08:10:00\n"
    )
    files = get_configured_files(
        load_source_config(tmp_path / "fleets.yaml"), str(tmp_path)
    )

    trips = valid_trips(read_landing(spark, files, [*TRIP_SCHEMA, "airport_fee"]))

    assert collect_tuples(
        trips, VENDOR, PASSENGERS, AMOUNT, "airport_fee", SOURCE_FILE
    ) == [(3, None, 12.5, None, "o'hare_2023-05.csv")]


def test_mapping_to_missing_column_raises(spark, landing):
    source = {"name": "yellow_tripdata_%Y-%m.parquet", "first_month": "2023-05"}
    files = get_configured_files(
        {"sources": [source | {"columns": {AMOUNT: "paid"}}]}, landing
    )

    with pytest.raises(MissingColumnsError, match="columns: total_amount$"):
        read_landing(spark, files)


@pytest.mark.parametrize(
    ("source", "complaint"),
    [
        ({"name": "a"}, "lacks: first_month"),
        ({"name": "a", "first_month": "2023-05", "colums": {}}, "unknown keys: colums"),
        (
            {"name": "a", "first_month": "2023-05", "columns": {"fare": "x"}},
            "unknown keys: fare",
        ),
        (
            {"name": "a", "first_month": "2023-05", "last_month": "2023-06"},
            "more than once: a",
        ),
        (
            {"name": "a", "first_month": "2023-05", "last_month": "2023-04"},
            "before its start",
        ),
    ],
)
def test_invalid_source_config_raises(source, complaint):
    with pytest.raises(ValueError, match=complaint):
        get_configured_files({"sources": [source]}, "landing")


def test_audit_folder_reports_file_statuses_sorted_by_name(spark, landing, tmp_path):
    Path(landing, "_hollow.parquet").touch()
    Path(landing, "notes.txt").write_text("not a trip file")
    Path(landing, "archive").mkdir()
    expected = [file.name for file in monthly_files(landing)[1:]] + ["june.parquet"]

    findings = audit_folder(spark, landing, expected).collect()

    assert [(row.file_name, row.status) for row in findings[:4]] == [
        ("_hollow.parquet", "unexpected"),
        ("june.parquet", "missing"),
        ("yellow_tripdata_2023-01.parquet", "unexpected"),
        ("yellow_tripdata_2023-02.parquet", "present"),
    ]
    assert [row.size_bytes for row in findings[:2]] == [0, None]
    assert len(findings) == 7 and findings[3].size_bytes > 0
    empty_folder_audit = audit_folder(spark, f"{landing}/archive", expected)
    assert collect_tuples(empty_folder_audit, "status") == [("missing",)] * 5


def test_list_folder_writes_one_file_per_page(spark, tmp_path):
    names = [f"file_{number}" for number in range(7)]
    for name in names:
        touch(spark, str(tmp_path / name))

    listing = list_folder(spark, str(tmp_path), page_rows=3)

    assert collect_tuples(listing, "file_name") == list(zip(names))
    assert len(listing.inputFiles()) == 3


def test_undated_file_warnings_are_capped_and_summarized(spark, caplog):
    names = [f"upload_{number}" for number in range(9)] + [
        "yellow_tripdata_2023-05.parquet"
    ]

    warn_of_undated_files(
        create_small_df(spark, zip(names * 2), {SOURCE_FILE: "string"}), named=2
    )

    assert caplog.messages == [
        "upload_0 names no real month; its 2 rows are not loaded",
        "upload_1 names no real month; its 2 rows are not loaded",
        "In all, 9 files with 18 rows name no real month; undated_files lists them",
    ]


def test_schema_drift_is_null_for_column_missing_from_first_month(spark):
    monthly_dfs = {
        "first": spark.sql("SELECT 1 fee"),
        "next": spark.sql("SELECT 'x' new, 1L Fee"),
    }

    assert collect_tuples(schema_drift(spark, monthly_dfs)) == [
        ("first", "fee", 1, "int", False, False),
        ("next", "Fee", 2, "bigint", True, True),
        ("next", "new", 1, "string", None, None),
    ]


def test_landing_preview_returns_twenty_source_rows(spark, tiny_dir):
    source = pq.read_table(f"{tiny_dir}/trips_2023_05.parquet")
    preview = landing_preview(spark, tiny_dir).toArrow()

    def count_occurrences(table):
        return Counter(tuple(row.values()) for row in table.to_pylist())

    assert preview.schema.equals(source.schema)
    assert preview.num_rows == 20 and count_occurrences(preview) <= count_occurrences(
        source
    )


def parse_payload_with_python(payload):
    """Return (is_json_object, vendor, amount), using Python's JSON parser as the reference."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return False, None, None
    vendor = parsed.get(VENDOR)
    amount = parsed.get(AMOUNT)
    return (
        True,
        vendor if type(vendor) is int and abs(vendor) < 2**63 else None,
        float(amount) if type(amount) in (int, float) else None,
    )


def test_payload_parsing_matches_strict_python_json_parser(spark):
    # All payloads are synthetic; most are single-character mutations of a valid payload.
    valid = json.dumps(
        {"meter": {"ids": [1, {"k": "v"}]}, VENDOR: 2, "ok": True, AMOUNT: -12.5e1}
    )
    rng = random.Random(3)
    payloads = {valid[:n] for n in range(len(valid) + 1)}
    payloads |= {
        valid[:pos]
        + rng.choice(["", *"{}[]\",:\\ 1x.'"])
        + valid[pos + rng.randint(0, 1) :]
        for pos in rng.choices(range(len(valid) + 1), k=3000)
    }
    payloads |= {
        f"{valid},{valid}",
        f"{valid}]",
        f'{valid},{{"seal":0}}]',
        f"[{valid}]",
        '""',
        "7",
    }
    payloads |= {f'{{"{AMOUNT}":NaN}}', f"{{'{VENDOR}':1}}"}
    payloads |= {f'{{"{VENDOR}":{"9" * 30},"{AMOUNT}":1}}'}
    payloads |= {f'{{"{AMOUNT}":1,"{AMOUNT}":2}}', f'\n{{"seal":"wax","{VENDOR}":3}}\t'}
    rows = [(1, 1, 1, 1, datetime(2023, 5, 1), payload) for payload in payloads]

    messages = parse_messages(
        create_small_df(spark, rows, {**ENVELOPE_SCHEMA, "payload": "string"})
    )

    for message in messages.collect():
        actual = (message.status != "malformed", message[VENDOR], message[AMOUNT])
        assert actual == parse_payload_with_python(message.payload), message.payload


@pytest.mark.parametrize("connections", [1, 2, 5])
def test_partitioned_jdbc_read_lands_all_rows(spark, tmp_path, connections):
    # Derby runs embedded in the Spark JVM and does not open a port.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:fleet_{connections};create=true"
    pickups = [
        None,
        "2001-01-01 00:00",
        "2023-05-01 00:00",
        "2023-05-16 12:00",
        "2037-01-01 00:00",
    ]
    source_df = make_raw_df(spark, [trip(pickup) for pickup in pickups * 2]).select(
        *TRIP_SCHEMA
    )
    source_df.write.jdbc(url, "trips", mode="overwrite")

    extract = external.read_jdbc(
        spark,
        url,
        "trips",
        month=MAY,
        pickup_column=f'"{PICKUP}"',
        connections=connections,
    )
    file = external.write_landing_file(
        extract, LandingFile("database", str(tmp_path / "landed"), MAY)
    )

    assert extract.rdd.getNumPartitions() == connections
    assert collect_tuples(read_landing(spark, [file]), *TRIP_SCHEMA) == collect_tuples(
        source_df
    )
    assert valid_trips(read_landing(spark, [file])).count() == 4


def write_fake_api_pages(spark, folder, *bodies):
    """Write each response body to a file that simulates an API page and return the page URLs."""
    for number, body in enumerate(bodies, start=1):
        (folder / f"page-{number}.json").write_text(body)
    return external.build_page_urls(
        spark, folder.as_uri() + "/page-{page}.json", range(1, number + 1)
    )


@pytest.mark.parametrize("json_lines", [False, True])
def test_api_pages_are_landed_and_validated_like_files(spark, tmp_path, json_lines):
    def make_page(*trips):
        records = [json.dumps(row, default=str) for row in trips]
        return "\n".join(records) + "\n" if json_lines else f"[{', '.join(records)}]"

    bodies = (
        make_page(trip(), trip(amount="n/a")),
        make_page(),
        make_page(trip(passengers=None, amount=7)),
    )
    extract = external.read_api(
        write_fake_api_pages(spark, tmp_path, *bodies), json_lines=json_lines
    )
    file = external.write_landing_file(
        extract, LandingFile("api", str(tmp_path / "landed"), MAY)
    )
    landing_df = read_landing(spark, [file])

    assert landing_df.count() == 3
    assert_same_rows(
        collect_tuples(valid_trips(landing_df), PASSENGERS, AMOUNT, DROPOFF),
        [
            (1.0, 10.0, datetime(2023, 5, 10, 8, 10)),
            (None, 7.0, datetime(2023, 5, 10, 8, 10)),
        ],
    )


@pytest.mark.parametrize(
    "body", ['[{"VendorID": 1}, {"Vend', "", '{"error": "try later"}']
)
def test_malformed_api_page_fails_the_job(spark, tmp_path, body):
    # The malformed pages are synthetic test data.
    with pytest.raises(Exception, match="MALFORMED_RECORD|USER_RAISED"):
        external.read_api(write_fake_api_pages(spark, tmp_path, body)).collect()


def test_extract_missing_required_columns_is_not_written(spark, tmp_path):
    with pytest.raises(MissingColumnsError):
        external.write_landing_file(
            spark.range(3), LandingFile("api", str(tmp_path / "landed"), MAY)
        )

    assert not (tmp_path / "landed").exists()


@pytest.mark.parametrize(
    ("statuses", "succeeds"),
    [([503, 429, 200], True), ([404], False), ([500] * 3, False)],
)
def test_only_transient_http_errors_are_retried(monkeypatch, statuses, succeeds):
    remaining_statuses = list(statuses)

    def fake_urlopen(request, timeout):
        # The header value is a dummy API key.
        assert request.get_header("X-key") == "made-up"
        if (status := remaining_statuses.pop(0)) != 200:
            raise HTTPError(request.full_url, status, "refused", None, None)
        return io.BytesIO(b"[]")

    monkeypatch.setattr(external, "urlopen", fake_urlopen)
    fetch = external.make_fetcher({"X-Key": "made-up"}, attempts=3, pause_seconds=0)

    if succeeds:
        assert fetch("https://fleet.example/trips") == "[]"
    else:
        with pytest.raises(HTTPError):
            fetch("https://fleet.example/trips")
    assert remaining_statuses == []
