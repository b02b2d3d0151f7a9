"""Detect a response body's charset from its bytes, using a naive Bayes classifier over byte pairs.

The features are the distinct pairs that start with a non-ASCII byte. Markup, including any charset declaration, is
therefore ignored, and neither a few corrupt bytes nor a frequently repeated phrase can dominate the prediction.
"""

import codecs
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.decoding import CHARSETS
from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

COUNTS_SCHEMA = "charset string, byte_pair int, pages bigint"
NUM_BYTE_PAIRS = 128 * 256
# Total pseudocount used to smooth each charset, allocated in proportion to its observed counts per 16x16 block.
SMOOTHING_PAIRS = 100
_META_TAG = re.compile(rb"<meta[^>\x80-\xff]{0,1000}>", re.IGNORECASE)


def extract_byte_pairs(body: bytes) -> np.ndarray:
    """Return the indices of the distinct byte pairs that start with a non-ASCII byte, ignoring the BOM and meta tags."""
    data = np.frombuffer(
        _META_TAG.sub(b"", body.removeprefix(codecs.BOM_UTF8)) + b"\n", np.uint8
    )
    starts = np.flatnonzero(data >= 128)
    return np.unique((data[starts].astype(np.int32) - 128) * 256 + data[starts + 1])


def _count_partition_byte_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    counts = {charset: np.zeros(NUM_BYTE_PAIRS, np.int64) for charset in CHARSETS}
    for batch in batches:
        for charset, body in zip(batch["charset"], batch["body"]):
            counts[charset.as_py()][extract_byte_pairs(body.as_py())] += 1
    for charset, pair_counts in counts.items():
        seen_pairs = np.flatnonzero(pair_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "charset": pa.repeat(charset, len(seen_pairs)),
                "byte_pair": seen_pairs,
                "pages": pair_counts[seen_pairs],
            }
        )


def count_byte_pairs(labelled_df: DataFrame) -> DataFrame:
    """Count the ``pages`` containing each ``byte_pair``, over all rows with a ``body`` and a known ``charset``.

    The result fully defines the model. It has at most 98,304 rows, which also bounds the output of each task.
    """
    training_df = labelled_df.where(
        F.col("charset").isin(*CHARSETS) & F.col("body").isNotNull()
    ).select("charset", "body")
    partial_counts = training_df.mapInArrow(_count_partition_byte_pairs, COUNTS_SCHEMA)
    return partial_counts.groupBy("charset", "byte_pair").agg(
        F.sum("pages").alias("pages")
    )


def _compute_log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Compute smoothed log likelihoods. Unseen pairs back off to their block, so new characters score like nearby ones."""
    blocks = counts.reshape(-1, 8, 16, 16, 16)
    totals = blocks.sum(axis=(1, 2, 3, 4), keepdims=True)
    block_prior = (blocks.mean(axis=(2, 4), keepdims=True) + 1 / NUM_BYTE_PAIRS) / (
        totals + 1
    )
    return np.log(
        (blocks + SMOOTHING_PAIRS * block_prior) / (totals + SMOOTHING_PAIRS)
    ).reshape(counts.shape)


@dataclass(frozen=True)
class CharsetModel:
    """Charset classifier backed by a 768 KB broadcast of byte pair log likelihoods for each charset."""

    weights: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CharsetModel":
        """Load the model from the saved Parquet output of :func:`count_byte_pairs`."""
        columns = spark.read.schema(COUNTS_SCHEMA).parquet(path).toArrow().to_pydict()
        counts = np.zeros((len(CHARSETS), NUM_BYTE_PAIRS))
        counts[list(map(CHARSETS.index, columns["charset"])), columns["byte_pair"]] = (
            columns["pages"]
        )
        return cls(spark.sparkContext.broadcast(_compute_log_likelihoods(counts)))

    def guess(self, body: Column) -> Column:
        """Predict a body's ``charset``, with its probability as ``confidence``. Both are null for a null body.

        Uses a uniform prior. Pure ASCII decodes identically in every charset and is reported as UTF-8 with confidence 1.
        """
        weights, charsets = self.weights, CHARSETS

        def predict(data: bytes | None) -> tuple:
            if data is None:
                return None, None
            if not len(pairs := extract_byte_pairs(data)):
                return charsets[0], 1.0
            scores = weights.value[:, pairs].sum(axis=1)
            return charsets[scores.argmax()], 1 / np.exp(scores - scores.max()).sum()

        @F.arrow_udf("charset string, confidence double")
        def predict_batch(bodies: pa.Array) -> pa.Array:
            result_type = pa.struct(
                [("charset", pa.string()), ("confidence", pa.float64())]
            )
            return pa.array((predict(value.as_py()) for value in bodies), result_type)

        return predict_batch(body)
