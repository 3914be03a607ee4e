import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterlake import Layers, create_layer_schemas
from meterlake.session import session_settings
from tests import landing_folder, odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        # The same plans run on several datasets, so keep their generated code cached.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def new_york_session(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        yield


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test inputs stay in multiple partitions."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(scope="session")
def data_root():
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(folder)


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_edge_case_tables(
        Path(tiny_dir), tmp_path_factory.mktemp("odd")
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_empty_tables(
        Path(tiny_dir), tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def landing(tmp_path):
    """Create a landing folder of five small monthly files with column type drift."""
    return landing_folder.write_drifted_months(tmp_path / "landing")


@pytest.fixture(params=["folders", "catalog"])
def make_layers(request, spark, tmp_path):
    """Return a factory for the three output tables, parametrized as folders or catalog tables."""
    root = str(tmp_path / "lake")
    if request.param == "folders":
        return partial(Layers.in_folder, root)
    create_layer_schemas(spark)
    return partial(Layers.in_catalog, "spark_catalog", location=root)
