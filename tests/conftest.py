"""Spark session and test data fixtures.

Query planning dominates Spark's runtime on small tables, so the slower checks run concurrently in threads.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import SparkSession

from clickloom.operators.slicing import SLICE_ROWS_SETTING
from clickloom.session import build_session, run_concurrently
from tests.tables import make_edge_case_tables, write_tables

TEST_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # Lets sessions share their generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}
# Force tiny tables through the large-table code paths, and use a time zone with daylight saving time.
STRESS_CONF = {
    SLICE_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    catalog_dir = str(tmp_path_factory.mktemp("catalog"))
    session = build_session(
        "local[*]", {**TEST_CONF, "spark.sql.warehouse.dir": catalog_dir}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> SparkSession:
    return _create_stress_session(spark)


@pytest.fixture(params=["spark", "strained"])
def any_session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path of a sample large enough to evaluate a model or a sketch."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=2)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def on_all_inputs(
    spark: SparkSession, sample_dir: str, awkward_dir: str, empty_dir: str
) -> Callable:
    """Return a runner that calls ``check(session, data_dir)`` on the sample, edge-case and empty datasets."""

    def run_with_error_context(
        check: Callable, session: SparkSession, data_dir: str
    ) -> None:
        try:
            check(session, data_dir)
        except Exception as error:
            error.add_note(f"on the tables in {data_dir}")
            raise

    def run(check: Callable) -> None:
        cases = (
            (spark, sample_dir),
            (_create_stress_session(spark), awkward_dir),
            (spark.newSession(), empty_dir),
        )
        run_concurrently(
            spark, *(partial(run_with_error_context, check, *case) for case in cases)
        )

    return run


@pytest.fixture(scope="module")
def ahead(request: pytest.FixtureRequest) -> Iterator[Callable]:
    """Return a runner for ``check(name)`` whose first call submits all selected test cases to a thread pool.

    Only one test per module may use this fixture, and it must be parametrized by ``name``.
    """
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and "ahead" in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    futures = {}

    def run(check: Callable[[str], None], name: str) -> None:
        if not futures:
            futures.update(
                {case_name: pool.submit(check, case_name) for case_name in names}
            )
        futures[name].result()

    with ThreadPoolExecutor(4) as pool:
        yield run
        pool.shutdown(cancel_futures=True)


def _create_stress_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in STRESS_CONF.items():
        session.conf.set(key, value)
    return session
