"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from formbook.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


@cache
def _get_application_folder(context: SparkContext, shared: str) -> str:
    return Folder(SparkSession.active(), shared).create_temporary(
        f"formbook-{context.applicationId}"
    )


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path on shared storage, whose contents last until the application ends."""
    root = _get_application_folder(spark.sparkContext, get_shared_folder(spark))
    return f"{root}/{prefix}-{uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return a job's output path: ``output`` if given, otherwise a temporary work folder."""
    return output.rstrip("/") if output else new_work_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and return a DataFrame that reads it back.

    Unlike an RDD checkpoint, the Parquet scan supports column pruning and gives the optimizer accurate
    size statistics, which keeps join strategy selection reliable across the iterations of a loop.
    """
    path = new_work_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate global aggregates in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_cols)), observation.get


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return materialized, metrics["rows"]
