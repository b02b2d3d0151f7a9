"""Helpers for Spark session setup, code serialization and concurrent job submission."""

import sys
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A page can be half a megabyte, so the default of 4,096 rows per batch can run a task out of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The streaming queries have no watermarks, so their state can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
MAX_CONCURRENT_WRITES = 12
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_cluster_session(app_name: str) -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=SPARK_CONF).getOrCreate()


def create_local_session(app_name: str, cores: int, memory: str = "8g") -> SparkSession:
    """Return a local-mode session with ``cores`` worker threads."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SPARK_CONF | local_conf)
        .getOrCreate()
    )


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    With Spark's default, copies of a single batch of pages or documents can use hundreds of megabytes off-heap.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent writes concurrently so that straggler tasks do not leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
