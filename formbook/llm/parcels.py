"""Shuffle small integer records in compressed blocks, so each record costs a few bytes instead of a full row.

Records are stored as columns of non-negative integers. The first column is the key, and the second should be
ascending within each key. A task packs its records into at most ``FAN_OUT`` blocks. Larger key spaces are shuffled
in multiple hops, one base-``FAN_OUT`` digit of the key per hop, so block size does not shrink as keys are added.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formbook.llm.kernels.arrays import lengths_to_offsets

PACKED_BLOCK_SCHEMA = "key long, packed binary"
FAN_OUT = 1024
RECORD_BATCH_SIZE = 1 << 20
_NUM_SORTED_COLUMNS = 2

Records = Sequence[np.ndarray]


def _downcast(column: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(column, np.min_scalar_type(int(column.max(initial=0))))


def _compress_record_ranges(
    records: Records, offsets: Iterable[int]
) -> Iterator[bytes]:
    """Compress each range between consecutive offsets as byte planes, prefixed by its record count and column widths."""
    columns = list(map(_downcast, records))
    codec = pa.Codec("zstd")
    planes = np.vstack(
        [
            column.view(np.uint8).reshape(-1, column.itemsize).T.copy()
            for column in columns
        ]
    )
    widths = bytes(column.itemsize for column in columns)
    n_delta_planes = sum(widths[:_NUM_SORTED_COLUMNS])
    for start, end in pairwise(offsets):
        block = planes[:, start:end].copy()
        block[:n_delta_planes, 1:] -= planes[:n_delta_planes, start : end - 1]
        yield (end - start).to_bytes(4) + bytes(
            [len(widths)]
        ) + widths + codec.compress(block.ravel(), asbytes=True)


def pack_records(records: Records) -> bytes:
    """Compress records into a single block."""
    return next(_compress_record_ranges(records, [0, len(records[0])]))


def unpack(packed: bytes) -> Records:
    """Decompress a block into records, with each column in the narrowest unsigned integer type."""
    count = int.from_bytes(packed[:4])
    widths = list(packed[5 : 5 + packed[4]])
    planes = np.frombuffer(
        pa.decompress(packed[5 + len(widths) :], count * sum(widths), "zstd"), np.uint8
    )
    columns = np.split(
        planes.reshape(sum(widths), count), lengths_to_offsets(widths)[1:-1]
    )
    columns[:_NUM_SORTED_COLUMNS] = (
        deltas.cumsum(axis=1, dtype=np.uint8)
        for deltas in columns[:_NUM_SORTED_COLUMNS]
    )
    return [
        np.stack(column, axis=1).view(f"u{len(column)}").ravel() for column in columns
    ]


def joined(parts: Iterable[Records]) -> Records:
    """Concatenate batches of records, column by column."""
    return list(map(np.concatenate, zip(*parts)))


def batch_by_size(
    items: Iterable, size_fn: Callable[[object], int], limit: int = RECORD_BATCH_SIZE
) -> Iterator[list]:
    """Batch consecutive items, yielding each batch once its total size reaches ``limit``."""
    batch, total_size = [], 0
    for item in items:
        batch.append(item)
        if (total_size := total_size + size_fn(item)) >= limit:
            yield batch
            batch, total_size = [], 0
    if batch:
        yield batch


def _compute_hop_key_spans(n_keys: int) -> list[int]:
    """Return the number of keys per block for each shuffle hop."""
    return (
        [1]
        if n_keys <= FAN_OUT
        else [
            *(span * FAN_OUT for span in _compute_hop_key_spans(-(-n_keys // FAN_OUT))),
            1,
        ]
    )


def _pack_by_key_range(records: Records, span: int) -> pa.RecordBatch:
    keys = records[0].astype(np.int64, copy=False) // span
    sizes = np.bincount(bucket_ids := keys - keys.min())
    order = np.argsort(bucket_ids.astype(np.uint16), kind="stable")
    nonempty_buckets = np.flatnonzero(sizes)
    packed = _compress_record_ranges(
        [_downcast(column).take(order) for column in records],
        lengths_to_offsets(sizes[nonempty_buckets]).tolist(),
    )
    return pa.record_batch(
        {"key": keys.min() + nonempty_buckets, "packed": pa.array(packed, pa.binary())}
    )


def pack_for_shuffle(records: Records, n_keys: int) -> pa.RecordBatch:
    """Pack records with keys below ``n_keys`` into ``PACKED_BLOCK_SCHEMA`` rows for the first shuffle hop."""
    return _pack_by_key_range(records, _compute_hop_key_spans(n_keys)[0])


def _repack_for_next_hop(
    span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, key_blocks in groupby(blocks, itemgetter("key")):
        for parts in batch_by_size(
            (unpack(block["packed"]) for block in key_blocks),
            lambda records: len(records[0]),
        ):
            yield _pack_by_key_range(joined(parts), span)


def shuffle_intermediate_hops(blocks_df: DataFrame, n_keys: int) -> DataFrame:
    """Shuffle :func:`pack_for_shuffle` blocks through every hop but the last, where the caller groups them by ``key``."""
    for span in _compute_hop_key_spans(n_keys)[1:]:
        sorted_df = blocks_df.hint("rebalance", "key").sortWithinPartitions("key")
        blocks_df = sorted_df.mapInArrow(
            partial(_repack_for_next_hop, span), PACKED_BLOCK_SCHEMA
        )
    return blocks_df
