"""Exact top-k inner product search with block-max pruning.

Based on Mallia, Suel and Tonellotto, "Faster Learned Sparse Retrieval with Block-Max Pruning" (SIGIR 2024).
Each vector dimension is treated as a term. Documents are grouped into blocks of consecutive ids; a block stores each
term's minimum and maximum weight and a forward index of its vectors. A query uses those weights to compute an upper
bound for every block, then scores blocks in descending bound order until the bound drops below its k-th score.

Queries are broadcast in size-limited batches, so the search does not have to shuffle the index. The first pass
scores only each query's highest-bound blocks to get a lower bound (floor) on its k-th score. In the second pass,
each task starts from that floor and raises it while streaming its blocks, so few hits are shuffled. Pruning is
most effective when vectors are sparse or vectors with nearby ids are similar.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import repartition_if_small
from formbook.llm.kernels.arrays import flatten_lists, to_list_array
from formbook.llm.kernels.block_pruning import NO_SCORE, best_first
from formbook.llm.packed import Packed
from formbook.operators.relational import first_per_key, top_per_key, union_all
from formbook.workspace import materialize, materialize_with_metrics

# A query batch may exceed this by at most one vector. Each batch requires two scans of the index.
BATCH_BYTES = 32 << 20
INDEX_SCHEMA = "vec_ids array<long>, maxima array<long>, minima array<long>, forward array<array<long>>"


def quantise_embedding(embedding: Column, scale: int) -> Column:
    """Quantise each component x to ``floor(scale * x)``. Return null if any component is null or not finite."""
    components = embedding.cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(components, lambda x: F.floor(x * scale)))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
    return first_per_key(valid_df, ["vec_id"], ["vector"])


def _to_padded_matrix(
    lists: pa.Array | pa.ChunkedArray, min_width: int = 0
) -> np.ndarray:
    """Stack lists of integers as rows, padded with zeros."""
    values, lengths = flatten_lists(lists)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _build_blocks(
    block_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        weights = _to_padded_matrix(batch["vector"])
        starts = np.arange(0, len(batch), block_size)
        sizes = np.diff(starts, append=len(batch))
        widths = np.full(len(starts), weights.shape[1])
        yield pa.record_batch(
            {
                "vec_ids": to_list_array(batch["vec_id"], sizes),
                "maxima": to_list_array(
                    np.maximum.reduceat(weights, starts).ravel(), widths
                ),
                "minima": to_list_array(
                    np.minimum.reduceat(weights, starts).ravel(), widths
                ),
                "forward": to_list_array(batch["vector"], sizes),
            }
        )


def build_block_index(vectors: DataFrame, *, block_size: int = 32) -> DataFrame:
    """Index ``vectors`` (``vec_id`` and an integer array ``vector``) as one row of ``INDEX_SCHEMA`` per block.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the vector that
    sorts first. Vectors may differ in length; missing components are treated as zero. Other columns are ignored.
    """
    sorted_df = (
        materialize(_clean_vectors(vectors))
        .repartitionByRange("vec_id")
        .sortWithinPartitions("vec_id")
    )
    return sorted_df.mapInArrow(partial(_build_blocks, block_size), INDEX_SCHEMA)


def search_shard(
    queries: pa.Table,
    blocks: pa.Table,
    k: int,
    exclude_self: bool,
    floors: np.ndarray | int = NO_SCORE,
    max_blocks: int | None = None,
) -> tuple[pa.Table, int]:
    """Return each query's top ``k`` documents in ``blocks``, and the number of block evaluations.

    Documents scoring below a query's floor are excluded. If ``max_blocks`` is set, each query scores at most
    that many of its highest-bound blocks.
    """
    floors = np.full(len(queries), floors)
    query_ids, weights = queries["vec_id"].to_numpy(), _to_padded_matrix(
        queries["vector"], _to_padded_matrix(blocks["maxima"]).shape[1]
    )
    maxima, minima = (
        _to_padded_matrix(blocks[name], weights.shape[1])
        for name in ("maxima", "minima")
    )
    vec_ids = _to_padded_matrix(blocks["vec_ids"])
    valid_mask = (
        np.arange(vec_ids.shape[1]) < flatten_lists(blocks["vec_ids"])[1][:, None]
    )
    forward = np.zeros((*vec_ids.shape, weights.shape[1]), np.int64)
    forward[valid_mask] = _to_padded_matrix(
        blocks["forward"].combine_chunks().flatten(), weights.shape[1]
    )

    max_abs = np.abs(np.vstack([maxima, minima]).astype(float)).max(axis=0, initial=0)
    if (np.abs(weights.astype(float)) @ max_abs).max(initial=0) >= 2**62:
        weights, maxima, minima, forward = (
            values.astype(object) for values in (weights, maxima, minima, forward)
        )
    bounds = (weights.clip(min=0) @ maxima.T + weights.clip(max=0) @ minima.T).clip(
        NO_SCORE + 1, -NO_SCORE
    )
    eval_counts = []

    def score_blocks(
        query_idx: np.ndarray, block_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        eval_counts.append(len(block_idx))
        scores = (forward[block_idx] @ weights[query_idx, :, None])[..., 0].clip(
            NO_SCORE + 1, -NO_SCORE
        )
        is_candidate = valid_mask[block_idx] & ~(
            (vec_ids[block_idx] == query_ids[query_idx, None]) & exclude_self
        )
        return vec_ids[block_idx], np.where(
            is_candidate, scores.astype(np.int64), NO_SCORE
        )

    ids, scores = best_first(
        bounds.astype(np.int64), score_blocks, k, floors, max_blocks
    )
    is_hit = (scores > NO_SCORE) & (scores >= floors[:, None])
    hits = {
        "query_id": np.repeat(query_ids, is_hit.sum(axis=1)),
        "vec_id": ids[is_hit],
        "score": scores[is_hit],
    }
    return pa.table(hits), sum(eval_counts)


@dataclass(frozen=True)
class _BatchSearch:
    """Two-pass search of the index partitions for one batch of ``queries``, which must be sorted by id."""

    queries: Packed
    k: int
    exclude_self: bool
    blocks_in_step: int
    queries_in_step: int

    def _search(
        self,
        floors: np.ndarray,
        max_blocks: int | None,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.Table]:
        """Yield the hits for each shard, raising ``floors`` in place to the k-th scores found so far."""
        queries = self.queries.unpack()
        ids = queries["vec_id"].to_numpy()
        for shard in (
            shard
            for batch in batches
            for shard in pa.table(batch).to_batches(self.blocks_in_step)
        ):
            for start in range(0, len(queries), self.queries_in_step):
                chunk = slice(start, start + self.queries_in_step)
                hits, _ = search_shard(
                    queries[chunk],
                    pa.table(shard),
                    self.k,
                    self.exclude_self,
                    floors[chunk],
                    max_blocks,
                )
                query_ids, counts = np.unique(hits["query_id"], return_counts=True)
                has_k_hits = counts == self.k
                floors[ids.searchsorted(query_ids[has_k_hits])] = hits[
                    "score"
                ].to_numpy()[np.cumsum(counts)[has_k_hits] - 1]
                yield hits

    def floors(
        self, n_queries: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each query's batch position (``place``) and the score ``floor`` from its highest-bound blocks."""
        floors = np.full(n_queries, NO_SCORE)
        deque(self._search(floors, self.k, batches), maxlen=0)
        yield pa.record_batch({"place": np.arange(n_queries), "floor": floors}).filter(
            floors > NO_SCORE
        )

    def hits(
        self, floors: Packed, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top-k candidates for each query."""
        for hits in self._search(floors.unpack().copy(), None, batches):
            yield from hits.to_batches()

    def run(self, index: DataFrame, n_queries: int) -> DataFrame:
        """Run both passes and materialize the top-k documents for each query."""
        initial_floors = index.mapInArrow(
            partial(self.floors, n_queries), "place long, floor long"
        )
        initial_floors = (
            initial_floors.groupBy("place").agg(F.max("floor").alias("floor")).toArrow()
        )
        floors = np.full(n_queries, NO_SCORE)
        floors[initial_floors["place"].to_numpy()] = initial_floors["floor"].to_numpy()
        with Packed(index.sparkSession, floors) as packed_floors:
            hits = index.mapInArrow(
                partial(self.hits, packed_floors),
                "query_id long, vec_id long, score long",
            )
            top_k = top_per_key(
                hits, ["query_id"], [F.desc("score"), "vec_id"], self.k, "rank"
            )
            return materialize(top_k.select("query_id", "rank", "vec_id", "score"))


def _query_batch_id(n_batches: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_batches))


def _iter_query_batches(queries: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect the queries one batch at a time. Each batch fits in ``max_bytes``, excluding its longest vector."""
    row_bytes = 8 * (F.size("vector").cast("long") + 2)
    batch_size = F.zeroifnull(F.sum(row_bytes) - F.max(row_bytes))
    queries, metrics = materialize_with_metrics(queries, largest=batch_size)
    n_batches, largest_size = 1, metrics["largest"]
    while largest_size > max_bytes:
        n_batches = n_batches * largest_size // max_bytes + 1
        largest_size = (
            queries.groupBy(_query_batch_id(n_batches))
            .agg(batch_size.alias("excess"))
            .agg(F.max("excess"))
            .first()[0]
        )
    return (
        queries.where(_query_batch_id(n_batches) == batch_id)
        .toArrow()
        .sort_by("vec_id")
        for batch_id in range(n_batches)
    )


def search_top_k(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_self: bool = False,
    batch_bytes: int = BATCH_BYTES,
    blocks_per_task: int = 512,
    queries_per_task: int = 512,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` highest inner products.

    ``queries`` is cleaned the same way as the input to ``build_block_index``. Ties are broken by ascending
    ``vec_id``. A query with fewer than ``k`` candidates returns all of them, so an empty index returns no rows.
    An empty vector scores zero, and scores that overflow 64 bits saturate. ``exclude_self`` omits a query's own id.
    Each task processes ``blocks_per_task`` blocks and ``queries_per_task`` queries at a time. None of the size
    parameters affects the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    index = repartition_if_small(materialize(index))
    results = []
    for batch in _iter_query_batches(_clean_vectors(queries), batch_bytes):
        with Packed(index.sparkSession, batch) as packed_queries:
            search = _BatchSearch(
                packed_queries, k, exclude_self, blocks_per_task, queries_per_task
            )
            results.append(search.run(index, len(batch)))
    return union_all(results)
