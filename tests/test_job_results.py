"""Compare every job that has an exact result with its equivalent SQL or brute-force reference implementation."""

from pathlib import Path

import pytest

from formbook.catalog import JOBS
from formbook.plans.betting.backtests import bet_return_intervals
from formbook.plans.equivalent_sql import load_equivalent_sql
from tests.brute_force import file_jobs, network_jobs, page_jobs, repair_jobs, step_jobs
from tests.support.compare import assert_same_rows
from tests.support.runs import job_name, watching_writes

SCHEMA_LIST = Path(__file__).with_name("job_schemas.txt").read_text("utf-8")
EXPECTED_SCHEMAS = dict(line.split(": ", 1) for line in SCHEMA_LIST.splitlines())
JOBS_WITH_SQL = [job for job in JOBS.values() if load_equivalent_sql(job)]
REFERENCE_IMPLEMENTATIONS = {
    job: getattr(module, name)
    for module in (network_jobs, page_jobs, file_jobs, repair_jobs, step_jobs)
    for name, job in JOBS.items()
    if hasattr(module, name)
}


def assert_scalable(plan: str) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module", autouse=True)
def start_early(runs, selected_jobs):
    """Start the selected jobs. A job fails if any of its writes has a query plan that does not scale."""
    with watching_writes(assert_scalable):
        runs.start(selected_jobs)
        yield


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=job_name)
def test_job_matches_reference_implementation(job, runs, tables):
    expected = list(REFERENCE_IMPLEMENTATIONS[job](tables))
    assert expected
    assert_same_rows(runs[job].rows, expected, tolerance=1e-7)


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=job_name)
def test_job_matches_equivalent_sql(job, runs, tables):
    expected = tables.query(load_equivalent_sql(job))
    assert expected
    assert_same_rows(runs[job].rows, expected)


@pytest.mark.parametrize(
    "job", [*REFERENCE_IMPLEMENTATIONS, *JOBS_WITH_SQL], ids=job_name
)
def test_plan_has_no_cross_join_or_row_at_a_time_udf(job, runs):
    assert_scalable(runs[job].plan)


@pytest.mark.parametrize("job", [JOBS[name] for name in EXPECTED_SCHEMAS], ids=job_name)
def test_output_matches_published_schema(job, runs):
    assert runs[job].schema == EXPECTED_SCHEMAS[job_name(job)]
