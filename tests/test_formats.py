"""Tests for storage formats other than Parquet. The Delta Lake writer is mocked."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from meterlake import (
    CatalogTable,
    Folder,
    Layers,
    UnavailableFormatError,
    full_refresh,
    monthly_files,
)
from meterlake.plans.queries import refresh_storage_format
from meterlake.schema import MONTH, SILVER_SCHEMA
from meterlake.sinks import writing
from tests.support import select, collect_tuples


def test_unavailable_format_fails_before_any_write(spark, landing, tmp_path):
    lake = tmp_path / "lake"
    paths = [str(lake / name) for name in ("silver", "monthly", "hourly")]
    layers = Layers(
        Folder(paths[0]), Folder(paths[1]), Folder(paths[2], table_format="delta")
    )

    with pytest.raises(
        UnavailableFormatError, match="delta is unavailable.*io.delta:delta-spark"
    ):
        full_refresh(spark, monthly_files(landing), layers)

    assert not lake.exists()


def test_has_format_ignores_missing_data_source_options(spark):
    assert writing.has_format(spark, "jdbc") and not writing.has_format(spark, "avro")


def test_delta_overwrites_data_and_schema_in_place(spark, tmp_path, monkeypatch):
    calls = []

    def record_save(writer, target, **options):
        calls.append((target, options))

    def record_setting(writer, value):
        calls.append(value)
        return writer

    monkeypatch.setattr(writing, "has_format", lambda *_: True)
    for name in ("save", "saveAsTable"):
        monkeypatch.setattr(DataFrameWriter, name, record_save)
    for name in ("format", "mode"):
        monkeypatch.setattr(DataFrameWriter, name, record_setting)
    folder = Folder(str(tmp_path), (MONTH,), "delta")

    folder.replace(spark.range(1))
    folder.clear_partition(spark, SILVER_SCHEMA, date(2023, 5, 1))
    CatalogTable("default.trips", table_format="delta").replace(spark.range(1))

    assert calls[0::3] == ["delta"] * 3 and calls[1::3] == ["overwrite"] * 3
    assert calls[2::3] == [
        (folder.path, {"overwriteSchema": True, "partitionOverwriteMode": "static"}),
        (folder.path, {"replaceWhere": "pickup_month = '2023-05-01'"}),
        ("default.trips", {"overwriteSchema": True}),
    ]


def test_rejected_refresh_leaves_parquet_folders_unchanged(spark, any_dir):
    counts_sql = "SELECT count(*), count(DISTINCT pickup_month) FROM valid_trips"
    trip_count, month_count = select(
        f"{counts_sql} WHERE pickup_month < '2023-05-01'", any_dir
    ).values[0]

    result_df = refresh_storage_format(spark, any_dir)

    assert collect_tuples(
        result_df, "requested_format", "refused", "stored_format", "row_count"
    ) == [
        (requested_format, requested_format == "delta", "parquet", row_count)
        for requested_format in ("delta", "parquet")
        for row_count in (0, month_count, trip_count)
    ]
