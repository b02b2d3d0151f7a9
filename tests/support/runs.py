"""Run each job once and cache its result for reuse across tests."""

import inspect
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.support.compare import collect_dicts


def job_name(job: Callable) -> str:
    return job.__name__


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle bytes written."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def watching_writes(inspect_plan: Callable[[str], None]) -> Iterator[None]:
    """Call ``inspect_plan`` with the physical plan of each write in this context, including intermediate tables."""

    def wrap_write(write: Callable) -> Callable:
        def inspect_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
            inspect_plan(get_executed_plan(writer._df))
            write(writer, *args, **kwargs)

        return inspect_and_write

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "csv", "text", "save"):
            patch.setattr(
                DataFrameWriter, name, wrap_write(getattr(DataFrameWriter, name))
            )
        yield


@dataclass(frozen=True)
class Run:
    """A job's result rows, schema, physical plan and output directory."""

    rows: list[dict]
    schema: str
    plan: str
    output: Path

    def stored(self, name: str) -> list[dict]:
        return pq.read_table(self.output / name).to_pylist()


class JobRuns:
    """Runs jobs on one data directory, several at a time because query planning dominates on small data."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_root: Path,
        pool: ThreadPoolExecutor,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._outputs = output_root
        self._pool = pool
        self._runs: dict[Callable, Future] = {}

    def _run(self, job: Callable) -> Run:
        output = self._outputs / job.__name__
        options = (
            {"output": str(output)}
            if "output" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(self._spark, self._data_dir, **options)
        plan = get_executed_plan(result_df)
        return Run(
            collect_dicts(result_df),
            ", ".join(map(" ".join, result_df.dtypes)),
            plan,
            output,
        )

    def start(self, jobs: Iterable[Callable]) -> None:
        for job in jobs:
            if job not in self._runs:
                self._runs[job] = self._pool.submit(self._run, job)

    def __getitem__(self, job: Callable) -> Run:
        self.start([job])
        return self._runs[job].result()
