"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds sf0.001, sf0.01 and sf0.1."""

import os
from functools import partial

import pytest
from pyspark.sql import SparkSession

from tallyloft.session import JOB_SETTINGS
from tallyloft.warehouse.tables import Schema
from tests import support
from tests.awkward import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config(map=JOB_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "20")
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a DDL schema and row tuples."""
    return partial(support.frame, spark)


@pytest.fixture
def schema(spark):
    return Schema.scratch(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings until the end of the test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def data_set(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    return data_set("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """Return the path to the sample tables with extra nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(data_set("odd")):
        pytest.skip("TEST_DATA_DIR holds no data set called odd")
    return data_set("odd")


@pytest.fixture(scope="session")
def large_dir():
    return data_set("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return support.write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return support.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
