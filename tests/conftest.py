"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from filingflow.session import build_session, configured
from tests.awkward_tables import write_edge_case_tables

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Use a large UTC offset to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.driver.memory": "4g",
    # Recovery tests remove a stage's input, forcing more retries than a real cluster would see.
    "spark.stage.maxConsecutiveAttempts": "50",
    # Tests run each plan once, so the JVM's optimising compiler would never pay off.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables", default="sf0.001", help="the sample folder in TEST_DATA_DIR"
    )
    parser.addoption(
        "--awkward-seed", default=0, type=int, help="the seed of the awkward tables"
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root: Path, pytestconfig: pytest.Config) -> str:
    return str(data_root / pytestconfig.getoption("tables"))


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory, pytestconfig: pytest.Config) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir, pytestconfig.getoption("awkward_seed"))
    return str(data_dir)


@pytest.fixture(params=["sample", "awkward"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Yield a result future for each ``(query, folder)`` used by the module's selected tests.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    session_conf = {
        k: v for k, v in spark.conf.getAll.items() if spark.conf.isModifiable(k)
    }

    def run_query(query, data_dir):
        session = spark.newSession()
        with configured(session, session_conf):
            return query(session, data_dir).toArrow()

    test_params = [
        t.callspec.params for t in request.session.items if t.module is request.module
    ]
    cases = [
        (p["query"], request.getfixturevalue(f"{p['folder']}_folder"))
        for p in test_params
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)
