"""Compute the bit cost of symbol sequences by partitioning symbols by context instead of joining counts to each text.

All symbols that follow the same context are shuffled to one *slice*, where they are counted and scored in one step.
The counts thus cover the whole corpus without being materialized, and each symbol is shuffled once, in a few bytes.

To handle skew, a *hot* context (one too frequent to share a slice) gets dedicated slices. Its symbols are partitioned
across them by their next longer context, or evenly if there is none. Its counts are pre-aggregated and replicated to
each of those slices. The empty context is always hot. A context is encoded as its symbols plus one, most recent
first, with zero padding for positions before the start of the sequence.
"""

from collections.abc import Iterator
from functools import partial
from math import isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.kernels.arrays import (
    get_string_buffers,
    lengths_to_offsets,
    iter_text_slices,
)
from formbook.llm.kernels.context_mixing import (
    SymbolCode,
    extend_hashes,
    compute_symbol_costs,
)
from formbook.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    RECORD_BATCH_SIZE,
    shuffle_intermediate_hops,
    batch_by_size,
    joined,
    pack_records,
    pack_for_shuffle,
    unpack,
)
from formbook.operators.relational import union_all
from formbook.workspace import materialize

SLICE_SYMBOLS = 1 << 19
# A context is hot if it exceeds both 1/HOT_SHARE_OF_SLICE of a slice and 1/HOT_SHARE_OF_CORPUS of the corpus. The
# second threshold bounds the number of hot contexts of each length, since they are collected to the driver.
HOT_SHARE_OF_SLICE = 4
HOT_SHARE_OF_CORPUS = 1 << 20
# Use two-stage salted aggregation when a hot context's counts arrive in more packed blocks than this.
PARCELS_PER_SUM = 256
# Costs are summed in fixed point, with this many units per bit, so the total does not depend on summation order.
UNITS_PER_BIT = 1 << 12
# Number of low bits in a sequence ID that hold the row index within the task that assigned the ID.
_ROW_BITS = 33

History = tuple[int, ...]
Batches = Iterator[pa.RecordBatch]


class _SequenceChunk:
    """Concatenated sequences, with each symbol's ``history`` and the index of its longest ``hot`` context.

    ``hashes`` holds the hash of each symbol's next longer context. The symbols at the ``all_hot`` indices have none.
    """

    def __init__(
        self, rows: pa.RecordBatch, code: SymbolCode, order: int, hot_hashes: pd.Index
    ):
        data, offsets = get_string_buffers(rows["symbols"])
        self.rows = rows
        self.symbols = data.view(code.symbol_type)
        self.lengths = np.diff(offsets) // code.symbol_type.itemsize
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.history, lagged_symbols = [], self.symbols + np.uint32(1)
        for _ in range(order):
            self.history.append(lagged_symbols := np.roll(lagged_symbols, 1))
            lagged_symbols[self.starts] = 0

        # Single-symbol contexts use a lookup table. Longer contexts are hashed only if they can still be hot.
        hash_by_symbol = extend_hashes(np.uint64(0), np.arange(code.size + 1))
        prev_symbols = (
            self.history[0].astype(np.intp)
            if order
            else np.zeros(len(self.symbols), np.intp)
        )
        self.hot = hot_hashes.get_indexer(hash_by_symbol).clip(min=0).take(prev_symbols)
        self.hashes = hash_by_symbol.take(prev_symbols)
        self.all_hot = np.flatnonzero(self.hot > 0)
        for lagged_symbols in self.history[1:]:
            self.hashes[self.all_hot] = extended_hashes = extend_hashes(
                self.hashes[self.all_hot], lagged_symbols[self.all_hot]
            )
            hot_indices = hot_hashes.get_indexer(extended_hashes)
            self.all_hot = self.all_hot[still_hot := np.flatnonzero(hot_indices >= 0)]
            self.hot[self.all_hot] = hot_indices[still_hot]

    def of_sequence(self, column: str) -> np.ndarray:
        """Repeat each sequence's ``column`` value once per symbol."""
        return np.repeat(np.asarray(self.rows[column]), self.lengths)


def _iter_sequence_chunks(
    batches: Batches, code: SymbolCode, order: int, hot_hashes: np.ndarray
) -> Iterator[_SequenceChunk]:
    hot_index = pd.Index(hot_hashes)
    max_bytes = RECORD_BATCH_SIZE * code.symbol_type.itemsize
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["symbols"], max_bytes // 4)
    )
    for group in batch_by_size(
        sub_batches,
        lambda sub_batch: sub_batch["symbols"].total_values_length,
        max_bytes,
    ):
        yield _SequenceChunk(pa.concat_batches(group), code, order, hot_index)


def _hash_contexts(contexts: list[History]) -> np.ndarray:
    hashes = np.zeros(len(contexts), np.uint64)
    for depth in range(max(map(len, contexts))):
        active_indices = [
            i for i, context in enumerate(contexts) if len(context) > depth
        ]
        hashes[active_indices] = extend_hashes(
            hashes[active_indices],
            np.array([contexts[i][depth] for i in active_indices]),
        )
    return hashes


def _count_next_symbols(
    code: SymbolCode, order: int, hot_hashes: Broadcast, wanted: range, batches: Batches
) -> Batches:
    """Count the symbols after the ``wanted`` hot contexts, grouped by training flag and whether the sequence continues."""
    for chunk in _iter_sequence_chunks(batches, code, order, hot_hashes.value):
        bins = (chunk.symbols * np.uint32(2) + chunk.of_sequence("is_learnt")) * 2 + 1
        bins[chunk.starts - 1] -= 1
        selected = np.flatnonzero(chunk.hot >= wanted.start)
        bins, counts = np.unique(
            chunk.hot[selected] << 32 | bins[selected], return_counts=True
        )
        yield pack_for_shuffle(
            [bins >> 32, bins.astype(np.uint32), counts], wanted.stop
        )


def _aggregate_next_symbol_counts(
    sequences_df: DataFrame,
    code: SymbolCode,
    contexts: list[History],
    wanted: range,
    n_symbols: int,
    threshold: int,
) -> DataFrame:
    """Materialize training counts for the ``wanted`` hot contexts, and the ``followers`` that form longer hot contexts."""

    def sum_counts(batches: Batches) -> np.ndarray:
        totals = np.zeros(4 * code.size, np.int64)
        for _, bins, counts in (
            unpack(packed.as_py()) for batch in batches for packed in batch["packed"]
        ):
            np.add.at(totals, bins, counts.astype(np.int64))
        return totals

    def aggregate_partial(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        bins = np.flatnonzero(totals := sum_counts(batches))
        yield pa.record_batch(
            {
                "key": [key[0].as_py()],
                "packed": [pack_records([np.zeros_like(bins), bins, totals[bins]])],
            }
        )

    def aggregate_final(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        totals = sum_counts(batches).reshape(-1, 2, 2)
        train_counts = totals[:, 1].sum(axis=1)
        nonfinal_counts = totals[:, :, 1].sum(axis=1)
        train_symbols = np.flatnonzero(train_counts)
        hot_symbols = np.flatnonzero(nonfinal_counts > threshold)
        row = {
            "key": key[0].as_py(),
            "packed": pack_records([train_symbols, train_counts[train_symbols]]),
            "followers": hot_symbols,
            "uses": nonfinal_counts[hot_symbols],
        }
        yield pa.RecordBatch.from_pylist([row])

    broadcast_hashes = sequences_df.sparkSession.sparkContext.broadcast(
        _hash_contexts(contexts)
    )
    count_symbols = partial(
        _count_next_symbols, code, len(contexts[-1]), broadcast_hashes, wanted
    )
    blocks_df = shuffle_intermediate_hops(
        sequences_df.select("symbols", "is_learnt").mapInArrow(
            count_symbols, PACKED_BLOCK_SCHEMA
        ),
        wanted.stop,
    )
    if (n_chunks := n_symbols // RECORD_BATCH_SIZE + 1) > PARCELS_PER_SUM:
        salted_df = blocks_df.withColumn(
            "salt", F.pmod(F.hash("packed"), F.lit(isqrt(n_chunks)))
        )
        blocks_df = salted_df.groupBy("key", "salt").applyInArrow(
            aggregate_partial, PACKED_BLOCK_SCHEMA
        )
    schema = f"{PACKED_BLOCK_SCHEMA}, followers array<long>, uses array<long>"
    return materialize(blocks_df.groupBy("key").applyInArrow(aggregate_final, schema))


def _find_hot_contexts(
    sequences_df: DataFrame,
    code: SymbolCode,
    order: int,
    n_sequences: int,
    n_symbols: int,
    threshold: int,
) -> tuple[dict[History, int], DataFrame]:
    """Return the hot contexts with their frequencies, shortest first, and their symbol counts keyed by context index."""
    hot_contexts = {}
    new_contexts = {(): n_symbols}
    count_dfs = []
    while new_contexts and len(count_dfs) <= order:
        wanted = range(len(hot_contexts), len(hot_contexts) + len(new_contexts))
        hot_contexts |= sorted(new_contexts.items())
        count_dfs.append(
            _aggregate_next_symbol_counts(
                sequences_df,
                code,
                contexts := list(hot_contexts),
                wanted,
                n_symbols,
                threshold,
            )
        )
        next_symbol_rows = (
            count_dfs[-1]
            .selectExpr("key", "inline(arrays_zip(followers, uses))")
            .collect()
        )
        new_contexts = {
            (symbol + 1, *contexts[key]): frequency
            for key, symbol, frequency in next_symbol_rows
        }
        if n_sequences > threshold:
            new_contexts[(0,) * len(count_dfs)] = n_sequences
    return hot_contexts, union_all(count_dfs)


def _compute_slice_boundaries(
    hot_contexts: dict[History, int], slice_symbols: int
) -> np.ndarray:
    """Allocate each hot context enough slices for its symbols, excluding those assigned to a longer hot context."""
    remaining_counts = dict(hot_contexts)
    for context in filter(None, hot_contexts):
        remaining_counts[context[:-1]] -= hot_contexts[context]
    return lengths_to_offsets(
        np.array(list(remaining_counts.values())) // slice_symbols + 1
    )


def _partition_into_slices(
    code: SymbolCode, order: int, layout: Broadcast, batches: Batches
) -> Batches:
    hot_hashes, boundaries = layout.value
    for chunk in _iter_sequence_chunks(batches, code, order, hot_hashes):
        sequence_indices = chunk.starts.searchsorted(chunk.all_hot, side="right") - 1
        salts = np.asarray(chunk.rows["salt"])[sequence_indices].view(np.uint64)
        chunk.hashes[chunk.all_hot] = extend_hashes(
            salts, chunk.all_hot - chunk.starts[sequence_indices]
        )
        slice_ids = boundaries[chunk.hot] + (
            (chunk.hashes >> 32).view(np.int64) * np.diff(boundaries)[chunk.hot] >> 32
        )
        payload = [
            chunk.of_sequence("number"),
            chunk.of_sequence("is_learnt"),
            chunk.symbols,
            *chunk.history,
        ]
        yield pack_for_shuffle([slice_ids, *payload], int(boundaries[-1]))


def _replicate_counts_to_slices(
    counts_df: DataFrame, hot_contexts: dict[History, int], boundaries: np.ndarray
) -> DataFrame:
    """Replicate the counts of each non-empty hot context to every slice in which it occurs."""
    key_by_context = {context: key for key, context in enumerate(hot_contexts)}
    slice_ranges = [
        (
            key_by_context[context[:length]],
            length,
            boundaries[key],
            boundaries[key + 1] - 1,
        )
        for context, key in key_by_context.items()
        for length in range(1, len(context) + 1)
    ]
    slice_ranges = pa.table(
        list(np.array(slice_ranges, np.int64).reshape(-1, 4).T),
        ["key", "length", "first", "last"],
    )
    joined_df = counts_df.hint("merge").join(
        counts_df.sparkSession.createDataFrame(slice_ranges), "key"
    )
    return joined_df.selectExpr(
        "explode(sequence(first, last)) AS key", "packed", "length"
    )


def _sum_sequence_bits(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    totals = np.zeros(0)
    blocks = (unpack(packed.as_py()) for batch in batches for packed in batch["packed"])
    for _, row_indices, cost_units in map(
        joined, batch_by_size(blocks, lambda records: len(records[0]))
    ):
        updated_totals = np.bincount(row_indices, cost_units, len(totals))
        updated_totals[: len(totals)] += totals
        totals = updated_totals
    sequence_ids = (key[0].as_py() << _ROW_BITS) + np.arange(len(totals))
    yield pa.record_batch({"number": sequence_ids, "bits": totals / UNITS_PER_BIT})


def compute_sequence_bits(
    sequences_df: DataFrame,
    code: SymbolCode,
    order: int,
    slice_symbols: int = SLICE_SYMBOLS,
) -> DataFrame:
    """Materialize each sequence's ``number`` and its cost in ``bits``, using contexts of up to ``order`` symbols.

    ``sequences_df`` must be materialized and contain ``number`` (from ``monotonically_increasing_id``), non-empty
    binary ``symbols``, ``is_learnt`` (whether the sequence is training data), and a high-cardinality long ``salt``.
    """
    agg_exprs = (
        "count(*)",
        "zeroifnull(sum(length(symbols)))",
        f"zeroifnull(shiftright(max(number), {_ROW_BITS})) + 1",
    )
    n_sequences, n_bytes, n_tasks = sequences_df.selectExpr(*agg_exprs).first()
    n_symbols = n_bytes // code.symbol_type.itemsize
    threshold = max(
        slice_symbols // HOT_SHARE_OF_SLICE, n_symbols // HOT_SHARE_OF_CORPUS
    )
    hot_contexts, counts_df = _find_hot_contexts(
        sequences_df, code, order, n_sequences, n_symbols, threshold
    )
    boundaries = _compute_slice_boundaries(hot_contexts, slice_symbols)
    broadcast = sequences_df.sparkSession.sparkContext.broadcast
    unigram_counts = broadcast(
        counts_df.where("key = 0").select("packed").toArrow()["packed"].to_pylist()
    )

    def score_slice(blocks: pa.Table) -> pa.Table:
        n_shared = len(blocks["length"].drop_null())
        packed = blocks.sort_by("length")["packed"].to_pylist()
        if n_shared == len(packed):
            return blocks.select(["key", "packed"])[:0]
        shared_counts = list(map(unpack, unigram_counts.value + packed[:n_shared]))
        _, sequence_ids, is_training, symbols, *history = joined(
            map(unpack, packed[n_shared:])
        )
        starts = np.flatnonzero(np.append(True, sequence_ids[1:] != sequence_ids[:-1]))
        bits = np.add.reduceat(
            compute_symbol_costs(code, symbols, history, is_training, shared_counts),
            starts,
        )
        task_ids, row_indices = np.divmod(
            sequence_ids[starts].astype(np.int64), 1 << _ROW_BITS
        )
        return pa.table(
            pack_for_shuffle(
                [task_ids, row_indices, np.rint(bits * UNITS_PER_BIT).astype(np.int64)],
                n_tasks,
            )
        )

    partition_symbols = partial(
        _partition_into_slices,
        code,
        order,
        broadcast((_hash_contexts(list(hot_contexts)), boundaries)),
    )
    partitioned_df = sequences_df.select(
        "number", "symbols", "is_learnt", "salt"
    ).mapInArrow(partition_symbols, PACKED_BLOCK_SCHEMA)
    slices_df = union_all(
        [
            shuffle_intermediate_hops(partitioned_df, int(boundaries[-1])),
            _replicate_counts_to_slices(counts_df, hot_contexts, boundaries),
        ]
    )
    costs_df = shuffle_intermediate_hops(
        slices_df.groupBy("key").applyInArrow(score_slice, PACKED_BLOCK_SCHEMA), n_tasks
    )
    return materialize(
        costs_df.groupBy("key").applyInArrow(
            _sum_sequence_bits, "number long, bits double"
        )
    )
