from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from formbook.session import create_local_session
from formbook.sources.tables import SCHEMAS
from tests.support.odd_rows import generate_edge_case_tables
from tests.support.runs import JobRuns
from tests.support.tables import Tables, get_sample_dir, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--sample",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR that jobs are tested on",
    )


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    with create_local_session("formbook tests", cores=8) as session:
        session.sparkContext.setLogLevel("ERROR")
        # Results must not depend on the session time zone, so test in one with an unusual UTC offset.
        session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        yield session


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, object], None]:
    """Override a Spark config default for the duration of the test."""

    def override(name: str, value: object) -> None:
        spark.conf.set(name, value)
        request.addfinalizer(lambda: spark.conf.unset(name))

    return override


@pytest.fixture(scope="session")
def pool(spark: SparkSession) -> Iterator[ThreadPoolExecutor]:
    executor = ThreadPoolExecutor(max_workers=6)
    yield executor
    executor.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tables(
    pytestconfig: pytest.Config, tmp_path_factory: pytest.TempPathFactory
) -> Tables:
    """Return the sample tables with edge-case rows added and one venue removed from the lookup table."""
    sample = Tables(get_sample_dir(pytestconfig.getoption("sample")))
    edge_cases = generate_edge_case_tables()
    combined = {name: sample[name] + edge_cases.get(name, []) for name in SCHEMAS}
    combined["venues"] = [row for row in sample["venues"] if row["venue"] != "01"]
    return write_tables(tmp_path_factory.mktemp("tables"), **combined)


@pytest.fixture(scope="session")
def runs(
    spark: SparkSession,
    tables: Tables,
    pool: ThreadPoolExecutor,
    tmp_path_factory: pytest.TempPathFactory,
) -> JobRuns:
    """Return a job runner that uses ``tables`` as input."""
    return JobRuns(spark, tables.data_dir, tmp_path_factory.mktemp("outputs"), pool)


@pytest.fixture(scope="module")
def selected_jobs(request: pytest.FixtureRequest) -> list[Callable]:
    """Return the jobs that this module's selected tests are parametrized with."""
    module_items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    return [
        item.callspec.params["job"]
        for item in module_items
        if "job" in item.callspec.params
    ]
