import math
from operator import mul

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from formbook.llm.top_k_search import (
    build_block_index,
    quantise_embedding,
    search_shard,
    search_top_k,
)
from tests.llm.support import collect_all

# Low-cardinality components produce many tied scores.
TIED_VECTORS = [
    (vec_id, (np.random.default_rng(vec_id).integers(-2, 3, 4) / 3).tolist())
    for vec_id in range(300)
]
VALID_VECTORS = [
    *TIED_VECTORS,
    TIED_VECTORS[0],
    (310, []),
    (320, [0.0] * 4),
    (330, [-1.0]),
    (340, [0.5] * 9),
]
VALID_VECTORS += [(350, [1e15, -1e15]), (360, [1e15])]
INVALID_VECTORS = [
    (400, None),
    (410, [1.0, None]),
    (420, [math.nan]),
    (430, [-math.inf]),
    (None, [9.0]),
]
# Each id range uses its own small set of terms, simulating documents sorted by topic.
SPARSE_VECTORS = [
    (
        vec_id,
        [float(term // 2 == vec_id // 20) * (1 + vec_id % 7) for term in range(40)],
    )
    for vec_id in range(400)
]


def brute_force_top_k(rows, k: int) -> list[tuple[int, int, int, int]]:
    vectors = {vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows}
    expected = []
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 10 == 0):
        scores = {
            vec_id: min(sum(map(mul, vector, vectors[query_id])), 2**63 - 1)
            for vec_id, vector in vectors.items()
        }
        ranking = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranking[:k], start=1)
        ]
    return expected


@pytest.fixture(scope="module")
def results(spark):
    def create_vectors_df(rows):
        df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        return df.withColumns(
            {
                "vector": quantise_embedding(F.col("embedding"), 256),
                "score": F.lit(1),
                "shard": F.lit(1),
            }
        )

    def search(rows, k, **options):
        index = build_block_index(create_vectors_df(rows), block_size=4)
        queries_df = create_vectors_df(rows).where("vec_id % 10 = 0")
        return search_top_k(
            index,
            queries_df,
            k,
            exclude_self=True,
            blocks_per_task=20,
            queries_per_task=2,
            **options
        )

    return collect_all(
        spark,
        odd=lambda: search(VALID_VECTORS + INVALID_VECTORS, 5),
        batched=lambda: search(VALID_VECTORS + INVALID_VECTORS, 5, batch_bytes=1000),
        few=lambda: search(TIED_VECTORS[:21:10], 5),
        empty=lambda: search([], 5),
        sparse_index=lambda: build_block_index(
            create_vectors_df(SPARSE_VECTORS), block_size=8
        ),
    )


def test_results_match_brute_force_with_ties_and_edge_case_vectors(results):
    assert sorted(results["odd"]) == brute_force_top_k(VALID_VECTORS, 5)


def test_results_are_independent_of_query_batching(results):
    assert sorted(results["batched"]) == brute_force_top_k(VALID_VECTORS, 5)


def test_returns_all_candidates_when_fewer_than_k(results):
    assert (
        sorted(results["few"]) == brute_force_top_k(TIED_VECTORS[:21:10], 2)
        and results["empty"] == []
    )


def test_prunes_most_blocks_for_sparse_vectors(results):
    blocks = pa.Table.from_pylist([row.asDict() for row in results["sparse_index"]])
    query_rows = [
        {"vec_id": vec_id, "vector": [int(256 * x) for x in vector]}
        for vec_id, vector in SPARSE_VECTORS[::10]
    ]
    queries = pa.Table.from_pylist(query_rows)
    hits, n_blocks_scored = search_shard(queries, blocks, 3, exclude_self=True)
    assert [tuple(hit.values()) for hit in hits.to_pylist()] == [
        (query_id, *hit) for query_id, _, *hit in brute_force_top_k(SPARSE_VECTORS, 3)
    ]
    assert n_blocks_scored < len(queries) * len(blocks) / 10


def test_external_score_threshold_prunes_lower_blocks_and_keeps_ties(results):
    blocks = pa.Table.from_pylist([row.asDict() for row in results["sparse_index"]])
    query = pa.Table.from_pylist([{"vec_id": -1, "vector": [1]}])
    hits, _ = search_shard(query, blocks, 5, exclude_self=False, floors=7 * 256)
    assert hits["vec_id"].to_pylist() == [6, 13]
    assert (
        search_shard(query, blocks, 5, exclude_self=False, floors=7 * 256 + 1)[1] == 0
    )
