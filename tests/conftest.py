"""Shared fixtures for the Spark session and test datasets.

Tests that use the ``tables`` fixture run on small handmade tables full of edge cases. ``--tables`` selects
other datasets: ``empty``, or directories under ``TEST_DATA_DIR``, as in ``--tables handmade,empty,sf0.01``.
"""

import os
from contextlib import chdir
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter

from profilekit.session import build_session
from tests import handmade
from tests.brute_force import Tables
from tests.compare import UNSCALABLE_PLAN_NODES, physical_plan

# The tables are too small to benefit from the optimising JIT compiler, and a subprocess is spawned per local file.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="handmade",
        help="comma-separated sets of tables to test the jobs on",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        extra_datasets = [
            name
            for mark in metafunc.definition.iter_markers("also_on")
            for name in mark.args
        ]
        dataset_names = dict.fromkeys(
            metafunc.config.getoption("tables").split(",") + extra_datasets
        )
        metafunc.parametrize("tables", list(dataset_names), indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    # As on a cluster, failed tasks are retried, and tasks cannot import the package from their working directory.
    with chdir(tmp_path_factory.mktemp("executor")):
        session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def table_sets(tmp_path_factory):
    @cache
    def load_dataset(name: str) -> Tables:
        if name not in ("handmade", "empty"):
            if "TEST_DATA_DIR" not in os.environ:
                pytest.fail(
                    f"set TEST_DATA_DIR to the folder that holds the tables {name}",
                    pytrace=False,
                )
            return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))
        data_dir = tmp_path_factory.mktemp(name)
        for table, rows in handmade.all_tables().items():
            handmade.write(
                data_dir,
                table,
                rows if name == "handmade" or table.startswith("saved_") else [],
                n_files=3,
            )
        return Tables(str(data_dir))

    return load_dataset


@pytest.fixture(autouse=True)
def scalable_writes(monkeypatch):
    """Assert that the physical plan of every Parquet write has no unscalable nodes."""
    original_write = DataFrameWriter.parquet

    def write_with_plan_check(writer, *args, **kwargs):
        assert not UNSCALABLE_PLAN_NODES.search(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_plan_check)


@pytest.fixture
def tables(request, table_sets):
    return table_sets(request.param)


@pytest.fixture
def odd_tables(table_sets):
    """Return the handmade edge-case tables, for tests that depend on their specific contents."""
    return table_sets("handmade")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
