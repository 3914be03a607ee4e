"""Tests for helpers that use the caller's SparkSession and its shared storage directory."""

from types import SimpleNamespace

import pytest

from meterlake.session import run_concurrently, session_settings
from meterlake.workspace import materialize, get_shared_folder


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(5))

    assert materialized_df.count() == 5
    assert all(
        get_shared_folder(spark).split(":")[-1] in file
        for file in materialized_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_session_settings_are_restored_after_error(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)

    with pytest.raises(KeyError), session_settings(
        spark, {configured_key: "3", unset_key: "3"}
    ):
        raise KeyError

    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )


def test_run_concurrently_preserves_result_order_and_inherits_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        steps = [
            spark.range(3).count,
            lambda: context.getLocalProperty("spark.jobGroup.id"),
        ]
        assert run_concurrently(spark, steps) == [3, "nightly"]
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
