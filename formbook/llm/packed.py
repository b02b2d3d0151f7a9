"""Compressed broadcast variables that tasks decompress on demand."""

import pickle
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession


def serialize(value: Any) -> bytes:
    """Pickle and compress plain arrays. They must not depend on this package, which executors may not have installed."""
    data = pickle.dumps(value)
    return pickle.dumps((pa.compress(data, "zstd", asbytes=True), len(data)))


def unpack(payload: bytes) -> Any:
    """Decompress and unpickle the output of :func:`serialize`."""
    return pickle.loads(pa.decompress(*pickle.loads(payload), "zstd"))


class Packed:
    """A broadcast of plain arrays, compressed because Spark keeps several copies of a broadcast on each machine."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(serialize(value))

    def unpack(self) -> Any:
        """Return a decompressed copy of the broadcast value."""
        return unpack(self._broadcast.value)

    def __enter__(self) -> "Packed":
        return self

    def __exit__(self, *_) -> None:
        self._broadcast.destroy()
