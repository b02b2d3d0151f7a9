"""Exact stream deduplication without a watermark, using about one bit of state per id.

``dropDuplicates`` keeps a state row for every id it has seen, and without a watermark never evicts any. Ids increase
with arrival time, so one bitmap per id range holds the same information, and a full bitmap compresses to a few
bytes. Sparse ids are still deduplicated correctly, at the cost of one small state row each.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

BUCKET_BITS = 12
IDS_PER_BUCKET = 1 << BUCKET_BITS
# Serialize rows as JSON, because pandas would convert nullable integers to floats and timestamps to local time.
_ROW_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.take(np.unique(batch["id"], return_index=True)[1])


def _deduplicate_with_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    bitmap = (
        zlib.decompress(state.get[0]) if state.exists else bytes(IDS_PER_BUCKET // 8)
    )
    seen = np.unpackbits(np.frombuffer(bitmap, np.uint8))
    output_batches = []
    for batch in batches:
        bit_offsets, first_indices = np.unique(
            batch["id"].to_numpy() % IDS_PER_BUCKET, return_index=True
        )
        if len(new_indices := first_indices[seen[bit_offsets] == 0]):
            output_batches.append(batch[["row"]].iloc[new_indices])
            seen[bit_offsets] = 1
    if output_batches:
        state.update((zlib.compress(np.packbits(seen).tobytes()),))
    yield from output_batches


def deduplicate_stream(stream: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate narrow rows by a non-null integer id, however late the duplicates arrive.

    All rows of an id range are shuffled to one task, so each Arrow batch is deduplicated before the shuffle. A
    non-streaming DataFrame needs no state and falls back to ``dropDuplicates``.
    """
    if not stream.isStreaming:
        return stream.dropDuplicates([id_col])
    serialized = stream.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.to_json(F.struct("*"), _ROW_FORMAT_OPTIONS).alias("row"),
    )
    return (
        serialized.mapInArrow(_deduplicate_within_batches, serialized.schema)
        .withColumn("id_range", F.shiftright("id", BUCKET_BITS))
        .groupBy("id_range")
        .applyInPandasWithState(
            _deduplicate_with_state,
            "row string",
            "seen binary",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select(
            F.from_json(
                "row", stream.schema, _ROW_FORMAT_OPTIONS | {"mode": "FAILFAST"}
            ).alias("row")
        )
        .select("row.*")
    )
