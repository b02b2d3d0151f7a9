"""Tests that every job succeeds on empty tables, returns no data and writes no CSV files."""

import pytest

from formbook.catalog import JOBS
from tests.support.runs import JobRuns, job_name
from tests.support.tables import write_tables


@pytest.fixture(scope="module")
def empty_runs(spark, pool, selected_jobs, tmp_path_factory):
    tables = write_tables(tmp_path_factory.mktemp("empty"))
    runner = JobRuns(spark, tables.data_dir, tmp_path_factory.mktemp("outputs"), pool)
    runner.start(selected_jobs)
    return runner


@pytest.mark.parametrize("job", JOBS.values(), ids=job_name)
def test_empty_input_produces_empty_output(job, empty_runs):
    run = empty_runs[job]
    assert [row for row in run.rows if row.get("row_count") != 0] == []
    assert list(run.output.rglob("*.csv")) == []
