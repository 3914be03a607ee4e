"""Tests for replacing and updating folders, catalog tables and keyed tables."""

import os
from contextlib import suppress
from dataclasses import replace
from itertools import count

import pytest

from meterlake import CatalogTable, Folder, PublishError, filesystem
from meterlake.functions.numbers import integer_divide
from meterlake.session import session_settings, create_small_df
from meterlake.sinks.keyed import DELETED, KeyedTable
from tests.support import collect_tuples

PART_TEXT_SCHEMA = {"part": "int", "text": "string"}


@pytest.fixture(params=["folder", "orc folder", "managed table", "external table"])
def dataset(request, tmp_path):
    """Return a dataset partitioned by `part`, under a path that needs escaping."""
    path = str(tmp_path / "lake [1]" / "50% cópia")
    return {
        "folder": Folder(path, ("part",)),
        "orc folder": Folder(path, ("part",), "orc"),
        "managed table": CatalogTable("default.managed_pairs", ("part",)),
        "external table": CatalogTable(
            "default.pairs", ("part",), location=str(tmp_path / "a b")
        ),
    }[request.param]


def pairs(spark, *rows):
    return create_small_df(spark, rows, PART_TEXT_SCHEMA)


def test_replace_removes_old_rows_partitions_and_columns(spark, dataset):
    dataset.replace(
        pairs(spark, (1, "old"), (2, "old")).withColumnRenamed("text", "former")
    )

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        dataset.replace(pairs(spark, (2, "new")))

    assert sorted(dataset.read(spark).columns) == ["part", "text"]
    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == [(2, "new")]


def test_updates_preserve_other_partitions(spark, dataset):
    dataset.replace(pairs(spark, (1, "old"), (2, "old")))

    dataset.replace_partitions(pairs(spark, (2, "new"), (3, "new")))
    dataset.append(pairs(spark, (1, "more")))
    dataset.replace_partitions(pairs(spark))

    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == [
        (1, "more"),
        (1, "old"),
        (2, "new"),
        (3, "new"),
    ]


def test_empty_dataset_is_readable(spark, dataset):
    dataset.replace(pairs(spark))

    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == []


def test_clear_partition_removes_its_rows(spark, dataset):
    dataset.replace(pairs(spark, (1, "old"), (2, "old")))

    with session_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        for part in (2, 3):
            dataset.clear_partition(spark, PART_TEXT_SCHEMA, part)

    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == [(1, "old")]


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "1 part", "if(id < 3, 'new', raise_error('made up')) text"
    )


@pytest.mark.parametrize("partition_by", [(), ("part",)], ids=["flat", "partitioned"])
def test_failed_replace_preserves_rows_and_retry_overwrites_them(
    spark, dataset, partition_by
):
    dataset = replace(dataset, partition_by=partition_by)
    dataset.replace(pairs(spark, (1, "old"), (2, "old")))

    with pytest.raises(Exception, match="made up"):
        dataset.replace(make_failing_df(spark))
    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == [
        (1, "old"),
        (2, "old"),
    ]

    dataset.replace(pairs(spark, (3, "new")))
    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == [(3, "new")]


def test_interrupted_file_swap_leaves_folder_unpublished(spark, tmp_path, monkeypatch):
    def simulate_crash(*_):
        raise OSError("made-up crash")

    folder = Folder(str(tmp_path / "pairs"))
    folder.replace(pairs(spark, (1, "old")))
    monkeypatch.setattr(filesystem, "move_entries", simulate_crash)

    with pytest.raises(OSError, match="made-up crash"):
        folder.replace(pairs(spark, (2, "new")))

    assert not folder.is_published(spark) and os.listdir(tmp_path) == ["pairs"]


@pytest.mark.parametrize(
    ("dataset", "partition_by", "faults"),
    [
        ("external table", ("part",), 99),
        ("managed table", (), 99),
        ("managed table", ("part",), 1),
    ],
    indirect=["dataset"],
)
def test_table_stays_readable_after_failure_at_any_catalog_statement(
    spark, dataset, partition_by, faults, monkeypatch
):
    dataset = replace(dataset, partition_by=partition_by)
    original_sql = spark.sql

    def make_failing_sql(fail_after):
        counter = count()

        def sql(statement):
            if (
                not statement.startswith("DESCRIBE")
                and 0 <= next(counter) - fail_after < faults
            ):
                raise OSError("made-up crash")
            return original_sql(statement)

        return sql

    for fail_after in count():
        dataset.replace(pairs(spark, (1, "old")))
        with monkeypatch.context() as patch, suppress(OSError):
            patch.setattr(spark, "sql", make_failing_sql(fail_after))
            dataset.replace(pairs(spark, (2, "new")))
            break
        assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) in (
            [(1, "old")],
            [(2, "new")],
        )

    assert fail_after >= 3 and collect_tuples(
        spark.table(dataset.name), *PART_TEXT_SCHEMA
    ) == [(2, "new")]


@pytest.mark.parametrize("dataset", ["managed table"], indirect=True)
def test_managed_table_supports_self_overwrite(spark, dataset):
    dataset.replace(pairs(spark, (1, "only copy")))

    dataset.replace(dataset.read(spark).selectExpr("part + 1 AS part", "text"))

    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == [(2, "only copy")]


@pytest.mark.parametrize("dataset", ["folder", "orc folder"], indirect=True)
def test_folder_rejects_self_overwrite(spark, dataset):
    dataset.replace(pairs(spark, (1, "only copy")))

    with pytest.raises(PublishError, match="would destroy"):
        dataset.replace(dataset.read(spark))

    assert collect_tuples(dataset.read(spark, PART_TEXT_SCHEMA)) == [(1, "only copy")]


def test_replace_rejects_parent_of_input_but_allows_sibling_with_same_prefix(
    spark, tmp_path
):
    source = Folder(str(tmp_path / "data" / "silver_old"))
    source.replace(pairs(spark, (1, "only copy")))

    with pytest.raises(PublishError, match="would destroy"):
        Folder(f"file://{tmp_path}/data/").replace(source.read(spark))
    Folder(str(tmp_path / "data" / "silver")).replace(source.read(spark))


def test_replace_partitions_rejects_unpartitioned_dataset(spark, dataset):
    unpartitioned = replace(dataset, partition_by=())
    unpartitioned.replace(pairs(spark, (1, "old"), (2, "old")))

    for target in (unpartitioned, dataset):
        with pytest.raises(PublishError, match="partition"):
            target.replace_partitions(pairs(spark, (2, "new")))

    assert collect_tuples(unpartitioned.read(spark, PART_TEXT_SCHEMA)) == [
        (1, "old"),
        (2, "old"),
    ]


def test_partitioned_folder_rejects_unpartitioned_append(spark, tmp_path):
    Folder(str(tmp_path), ("part",)).replace(pairs(spark, (1, "old")))

    with pytest.raises(PublishError, match="partition"):
        Folder(str(tmp_path)).append(pairs(spark, (2, "new")))


@pytest.fixture(params=[(), ("part",)], ids=["flat", "partitioned"])
def located_table(request, spark, tmp_path):
    """Return an external table seeded with one row."""
    spark.sql("DROP TABLE IF EXISTS default.switched")
    table = CatalogTable("default.switched", request.param, location=str(tmp_path))
    table.replace(pairs(spark, (1, "old")))
    return table


def test_external_table_supports_self_overwrite(spark, located_table):
    for _ in range(2):
        located_table.replace(
            located_table.read(spark).selectExpr("part + 1 AS part", "text")
        )

    assert collect_tuples(located_table.read(spark, PART_TEXT_SCHEMA)) == [(3, "old")]


def test_replace_preserves_files_for_in_flight_readers(spark, located_table):
    files_being_read = located_table.read(spark).inputFiles()

    located_table.replace(pairs(spark, (2, "new")))

    assert collect_tuples(spark.read.parquet(*files_being_read), "text") == [("old",)]
    assert collect_tuples(located_table.read(spark, PART_TEXT_SCHEMA)) == [(2, "new")]


def test_failed_replace_leaves_table_unchanged(spark, located_table):
    with pytest.raises(Exception, match="made up"):
        located_table.replace(make_failing_df(spark))
    with pytest.raises(PublishError, match="no complete earlier copy"):
        located_table.restore_previous(spark)

    assert collect_tuples(located_table.read(spark, PART_TEXT_SCHEMA)) == [(1, "old")]


def test_failed_replace_and_rewrite_preserve_rollback_version(spark, located_table):
    located_table.replace(pairs(spark, (2, "mistake")))
    for _ in range(2):
        located_table.replace(located_table.read(spark), keep_undo=True)
    with pytest.raises(Exception, match="made up"):
        located_table.replace(make_failing_df(spark))

    located_table.restore_previous(spark)

    assert collect_tuples(located_table.read(spark, PART_TEXT_SCHEMA)) == [(1, "old")]


def test_replace_can_be_undone_and_redone(spark, located_table):
    located_table.replace(pairs(spark).withColumnRenamed("text", "other"))

    located_table.restore_previous(spark)
    assert collect_tuples(located_table.read(spark, PART_TEXT_SCHEMA)) == [(1, "old")]
    located_table.restore_previous(spark)
    assert located_table.read(spark).count() == 0


def test_restore_previous_requires_matching_partitioning(spark, located_table):
    other_partition_by = () if located_table.partition_by else ("part",)
    repartitioned_table = replace(located_table, partition_by=other_partition_by)
    repartitioned_table.replace(pairs(spark, (2, "new")))

    with pytest.raises(PublishError, match="partitioned"):
        repartitioned_table.restore_previous(spark)
    located_table.restore_previous(spark)

    assert collect_tuples(located_table.read(spark, PART_TEXT_SCHEMA)) == [(1, "old")]


def test_relative_location_resolves_against_working_directory(
    spark, located_table, tmp_path
):
    relative_table = replace(located_table, location=os.path.relpath(tmp_path))

    relative_table.replace(pairs(spark, (2, "new")))

    assert collect_tuples(relative_table.read(spark, PART_TEXT_SCHEMA)) == [(2, "new")]


def test_missing_catalog_schema_fails_before_any_write(spark, tmp_path):
    table = CatalogTable("nowhere.pairs", location=str(tmp_path / "pairs"))

    with pytest.raises(PublishError, match="schema nowhere does not exist"):
        table.replace(pairs(spark, (1, "new")))
    with pytest.raises(PublishError, match="not published"):
        table.read(spark)

    assert not (tmp_path / "pairs").exists()


def test_managed_table_keeps_no_previous_version_until_made_external(spark, tmp_path):
    managed_table = CatalogTable("default.moved")
    managed_table.replace(pairs(spark, (1, "first")))
    with pytest.raises(PublishError, match="no earlier copy"):
        managed_table.restore_previous(spark)

    external_table = replace(managed_table, location=str(tmp_path))
    for text in ("second", "third"):
        external_table.replace(pairs(spark, (1, text)))
    external_table.restore_previous(spark)

    assert collect_tuples(external_table.read(spark)) == [(1, "second")]


@pytest.fixture
def table(spark, tmp_path):
    schema = {"id": "int", "text": "string"}
    keyed_table = KeyedTable(
        str(tmp_path / "table"), schema, ("id",), integer_divide("id", 10)
    )
    keyed_table.create_if_absent(spark)
    return keyed_table


@pytest.fixture
def merge(spark, table, tmp_path):
    """Return a function that merges an id-to-text mapping as one batch; None deletes the row."""

    def merge_batch(batch_id, text_by_id):
        rows = [(key, text, text is None) for key, text in text_by_id.items()]
        changes_df = create_small_df(spark, rows, {**table.schema, DELETED: "boolean"})
        table.merge(spark, changes_df, batch_id, str(tmp_path / "staging"))
        return dict(collect_tuples(table.read(spark)))

    return merge_batch


def test_keyed_table_upserts_and_deletes_only_in_affected_buckets(spark, table, merge):
    inserted = {1: "a", 2: "b", 11: "c", 21: "d"}
    assert merge(0, inserted | {3: None}) == inserted
    unaffected_files = [
        file for file in table.read(spark).inputFiles() if "bucket=2" in file
    ]

    for _ in range(2):
        assert merge(1, {2: "B", 4: "e", 11: None}) == {1: "a", 2: "B", 4: "e", 21: "d"}
    assert merge(2, {}) == {1: "a", 2: "B", 4: "e", 21: "d"}
    assert merge(3, {1: None, 12: "f"}) == {2: "B", 4: "e", 12: "f", 21: "d"}
    assert set(unaffected_files) <= set(table.read(spark).inputFiles())


def test_batch_replay_recovers_bucket_lost_in_crash(spark, table, merge, monkeypatch):
    merge(0, {1: "a", 2: "b"})

    def clear_bucket_and_crash(folder, df):
        Folder(f"{folder.path}/bucket=0").replace(
            create_small_df(spark, [], table.schema)
        )
        raise OSError(
            "made-up crash between removing the old files and moving the new ones"
        )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "replace_partitions", clear_bucket_and_crash)
        merge(1, {2: "B"})

    assert merge(1, {2: "B"}) == {1: "a", 2: "B"}
