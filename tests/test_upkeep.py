"""Tests for Silver compaction and refresh rollback."""

from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest

from meterlake import (
    Folder,
    Layers,
    PublishError,
    as_silver,
    create_layer_schemas,
    full_refresh,
    monthly_files,
    refresh_silver,
)
from meterlake.plans.refresh import count_published_rows
from meterlake.plans.upkeep import compact_silver, roll_back
from meterlake.schema import MONTH, PICKUP, SILVER_SCHEMA
from meterlake.session import session_settings
from meterlake.sources.tables import load_trips
from tests.support import collect_tuples


@pytest.fixture
def tables(spark, tmp_path):
    create_layer_schemas(spark)
    return Layers.in_catalog(location=str(tmp_path / "lake"), partitioned=True)


@pytest.fixture
def scattered(spark, tiny_dir):
    return as_silver(load_trips(spark, tiny_dir)).repartition(6)


def test_table_is_compacted_in_place_into_sorted_files(spark, tables, scattered):
    tables.silver.replace(scattered)
    assert len(tables.read_silver(spark).inputFiles()) == 30

    compact_silver(spark, tables.silver)

    files = tables.read_silver(spark).inputFiles()
    assert len(files) == 5
    assert collect_tuples(tables.read_silver(spark)) == collect_tuples(scattered)
    for file in files:
        pickups = (
            pq.ParquetFile(unquote(urlsplit(file).path)).read()[PICKUP].to_pylist()
        )
        assert pickups == sorted(pickups)


def test_folder_compaction_requires_destination_and_splits_large_months(
    spark, scattered, tmp_path
):
    silver, compacted = (
        Folder(str(tmp_path / name), (MONTH,)) for name in ("old", "new")
    )
    silver.replace(scattered)

    with pytest.raises(PublishError, match="would destroy"):
        compact_silver(spark, silver)
    with session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k"}
    ):
        compact_silver(spark, silver, compacted)

    assert len(compacted.read(spark).inputFiles()) >= 10
    assert collect_tuples(compacted.read(spark, SILVER_SCHEMA)) == collect_tuples(
        scattered
    )


@pytest.mark.parametrize("reached_gold", [True, False])
def test_rollback_restores_previous_refresh(spark, landing, tables, reached_gold):
    files = monthly_files(landing)
    original_counts = collect_tuples(full_refresh(spark, files, tables))
    if reached_gold:
        full_refresh(spark, files[:1], tables)
    else:
        refresh_silver(spark, files[:1], tables.silver)
        compact_silver(spark, tables.silver)

    roll_back(spark, tables)

    assert collect_tuples(count_published_rows(spark, tables)) == original_counts


def test_folders_cannot_be_rolled_back(spark, tmp_path):
    with pytest.raises(PublishError, match="no earlier copy"):
        roll_back(spark, Layers.in_folder(str(tmp_path)))
