"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import hypothesis
import pytest
from pyspark.sql import SparkSession

from deedlens.operators import joins, nearest, ordering, regions, resampling
from deedlens.sources import deliveries, versioned
from deedlens.sources.tables import from_rows
from tests import datasets

hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override the session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from a schema and rows, in up to three partitions."""
    return lambda schema, rows: from_rows(spark, rows, schema).coalesce(3)


def shared_tables_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir():
    return shared_tables_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return shared_tables_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return shared_tables_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("awkward"), 3, **datasets.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def uniform_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("uniform"), 3, **datasets.make_constant_tables()
    )


@pytest.fixture(scope="session")
def blank_dir(tmp_path_factory):
    return datasets.write_tables(
        tmp_path_factory.mktemp("blank"), **datasets.make_null_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return datasets.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def dir_of(tmp_path_factory):
    """Return a factory that writes the given sales to a new directory, with all other tables empty."""
    return lambda sales: datasets.write_tables(
        tmp_path_factory.mktemp("own"), 3, house_sales=sales
    )


@pytest.fixture
def tiny_limits(monkeypatch):
    """Lower the size limits so that small tables exercise the large-scale code paths."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(joins, "PART_BYTES", 8_000)
    monkeypatch.setattr(ordering, "TASK_ROWS", 20)
    monkeypatch.setattr(nearest, "FANOUT_BITS", 2)
    monkeypatch.setattr(regions, "TILE_BITS", 2)
    monkeypatch.setattr(resampling, "BLOCK_VALUES", 50)
    monkeypatch.setattr(resampling, "FAN_OUT", 3)
    monkeypatch.setattr(deliveries, "PART_LINES", 40)


@pytest.fixture
def sort_bytes(monkeypatch):
    """Lower the per-file sort memory budget so that small tables span several files."""
    monkeypatch.setattr(versioned, "SORT_BYTES", 8_000)
    return versioned.SORT_BYTES


@pytest.fixture
def few_partitions(settings, tiny_limits):
    """Simulate large tables by disabling broadcast joins and using only two shuffle partitions."""
    settings(
        {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.shuffle.partitions": 2}
    )


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request):
    """Run a test once with the default limits and once with ``tiny_limits``."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
