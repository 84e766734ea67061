"""Fixtures and hooks for the shared local Spark session, test data directories and concurrent test execution."""

import inspect
import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetgauge.session import build_session
from tests import awkward
from tests.building import StreamHarness, without_broadcasts, write_tables

# These settings only reduce query and stream startup time, which dominates the runtime on inputs this small.
FAST_STARTUP_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # A large, fractional UTC offset with DST, to check that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    with build_session("fleetgauge-tests", settings | FAST_STARTUP_CONF) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def shuffling_spark(spark) -> SparkSession:
    return without_broadcasts(spark)


@pytest.fixture
def rig(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory: a day of messages and two weeks of readings from two dozen devices."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a data directory of small tables that cover edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the three data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def side_by_side(
    request, spark, tmp_path_factory
) -> Iterator[dict[pytest.Item, Future]]:
    """Run all selected tests that use this fixture in a thread pool, since a small query uses only one core.

    These tests can take parametrized values, session-scoped fixtures, and those ``resolve_argument`` creates per test.
    """

    def resolve_argument(test: pytest.Function, name: str):
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        match name:
            case "spark":
                return spark.newSession()
            case "tmp_path":
                return tmp_path_factory.mktemp("test")
            case "rig":
                return StreamHarness(spark, tmp_path_factory.mktemp("rig"))
            case "data_dir":
                return request.getfixturevalue(parameters[name])
        return parameters[name] if name in parameters else request.getfixturevalue(name)

    def submit_test(test: pytest.Function) -> Future:
        return pool.submit(
            test.obj,
            *[
                resolve_argument(test, name)
                for name in inspect.signature(test.obj).parameters
            ],
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            test: submit_test(test)
            for test in request.session.items
            if "side_by_side" in test.fixturenames
        }
        pool.shutdown(cancel_futures=True)


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Function]) -> None:
    """Run serial tests before concurrent ones, because some serial tests capture output or patch Spark."""
    items.sort(key=lambda test: "side_by_side" in test.fixturenames)


def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Report the outcome of a test submitted to the thread pool instead of running it again."""
    if "side_by_side" not in pyfuncitem.funcargs:
        return None
    pyfuncitem.funcargs["side_by_side"][pyfuncitem].result()
    return True
