"""Tests for declarative Gold tables, the star schema and the meter feed history."""

import json
from datetime import datetime, timedelta

import pytest

from meterlake import DeclarationError, Folder
from meterlake.plans import queries
from meterlake.plans.declared_gold import build_declared_tables
from meterlake.plans.history import HISTORY_SCHEMA, publish_history, trips_as_of
from meterlake.plans.star import ZONE_ID, StarSchema
from meterlake.schema import AMOUNT, DROPOFF_ZONE, PICKUP_ZONE, TRIP_SCHEMA, VENDOR
from meterlake.session import create_small_df
from meterlake.sinks.layers import make_folder_factory
from meterlake.sources.feed import FEED_SCHEMA, parse_messages
from meterlake.statements import load_statement
from tests.support import assert_matches_sql, trip, make_trips_df, collect_tuples


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        ({"name": "b", "source": "nowhere"}, "unknown source nowhere"),
        ({"name": "b", "source": "b"}, "read each other"),
        ({"name": "b", "source": "a", "filter": "VendorID = 1"}, "Table b.*VendorID"),
        (
            {"name": "b", "source": "a", "measures": {"n": "count("}},
            "Table b.*Syntax error",
        ),
        ({"name": "b", "source": "a", "partition_by": ["day"]}, "no column day"),
        ({"name": "b", "source": "a", "where": "true"}, "unknown keys: where"),
        ({"name": "a", "source": "valid_trips"}, "name of its own"),
        ({"name": "../b", "source": "a"}, "plain name"),
    ],
)
def test_invalid_declaration_fails_before_any_write(spark, tmp_path, faulty, complaint):
    declaration = {
        "tables": [faulty, {"name": "a", "source": "valid_trips", "columns": [AMOUNT]}]
    }

    with pytest.raises(DeclarationError, match=complaint):
        build_declared_tables(
            make_trips_df(spark, [trip()]),
            declaration,
            make_folder_factory(str(tmp_path)),
        )

    assert list(tmp_path.iterdir()) == []


def test_declared_tables_build_idempotently_in_dependency_order(spark, tmp_path):
    aggregation = {"group_by": {"vendor": VENDOR}, "measures": {"trips": "count(*)"}}
    table_specs = [
        {"name": "by_vendor", "source": "paid", **aggregation},
        {"name": "paid", "source": "valid_trips", "filter": "total_amount > 0"},
    ]
    trips_df = make_trips_df(spark, [trip(), trip(), trip(vendor=2), trip(amount=-1.0)])

    for _ in range(2):
        tables = build_declared_tables(
            trips_df, {"tables": table_specs}, make_folder_factory(str(tmp_path))
        )
        assert list(tables) == ["paid", "by_vendor"]
        assert collect_tuples(tables["by_vendor"]) == [(1, 2), (2, 1)]


def test_facts_joined_to_dimensions_match_valid_trips(spark, any_dir):
    trips_df = queries.trip_star_schema(spark, any_dir)

    attributes_df = trips_df.drop("vendor_key", "pickup_zone_key", "dropoff_zone_key")
    assert_matches_sql(
        attributes_df, load_statement("plans/trips_with_zone_names"), any_dir
    )
    zone_key_pairs = collect_tuples(trips_df, "pickup_zone_key", PICKUP_ZONE)
    zone_key_pairs += collect_tuples(trips_df, "dropoff_zone_key", DROPOFF_ZONE)
    for key_pairs in (
        set(zone_key_pairs),
        set(collect_tuples(trips_df, "vendor_key", VENDOR)),
    ):
        surrogate_keys = {key for key, _ in key_pairs}
        natural_keys = {key for _, key in key_pairs}
        assert len(key_pairs) == len(surrogate_keys - {None}) == len(natural_keys)


def test_incremental_loads_add_dimension_members_and_preserve_surrogate_keys(
    spark, tmp_path
):
    star = StarSchema.at(make_folder_factory(str(tmp_path)))
    zones_df = create_small_df(
        spark, [(1, "Quay"), (7, "Quay")], {ZONE_ID: "bigint", "zone_name": "string"}
    )

    def load_and_collect(*trips):
        star.load(make_trips_df(spark, trips), zones_df)
        return [
            collect_tuples(table.read(spark))
            for table in (star.facts, star.vendors, star.zones)
        ]

    april_snapshot = load_and_collect(trip("2023-04-01 08:00"))
    may_snapshot = load_and_collect(trip(vendor=0, route=(0, None)))

    assert all(
        set(before) < set(after) for before, after in zip(april_snapshot, may_snapshot)
    )
    assert load_and_collect(trip(vendor=0, route=(0, None))) == may_snapshot
    assert collect_tuples(star.zones.read(spark), ZONE_ID) == [
        (None,),
        (0,),
        (1,),
        (2,),
        (7,),
    ]


def test_history_supports_point_in_time_queries(spark, tmp_path):
    def to_timestamp(minutes):
        return datetime(2023, 5, 10) + timedelta(minutes=minutes)

    def make_message(message_id, revision, minutes, amount):
        values = {name: trip(amount=amount)[name] for name in TRIP_SCHEMA}
        payload = amount and json.dumps(values, default=str)
        return message_id, 1, revision, None, to_timestamp(minutes), payload

    # An insert, its duplicate, a late-arriving older revision, an update and a delete.
    events = [
        (5, 2, 10, 2.0),
        (5, 2, 10, 2.0),
        (9, 1, 70, 1.0),
        (6, 2, 200, 3.0),
        (7, 3, 201, None),
    ]
    folder = Folder(str(tmp_path / "history"))

    publish_history(
        parse_messages(
            create_small_df(spark, [make_message(*e) for e in events], FEED_SCHEMA)
        ),
        folder,
    )

    history_df = folder.read(spark, HISTORY_SCHEMA)
    snapshots = [
        collect_tuples(trips_as_of(history_df, to_timestamp(n)), AMOUNT)
        for n in (9, 10, 199, 200, 201)
    ]
    assert snapshots == [[], [(2.0,)], [(2.0,)], [(3.0,)], []]
    assert collect_tuples(history_df, "version_number", "message_id") == [
        (1, 5),
        (2, 6),
        (3, 7),
    ]
