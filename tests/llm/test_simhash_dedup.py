import numpy as np
import pytest
import xxhash

from formbook.llm.kernels.hamming_trie import find_spanning_edges
from formbook.llm.simhash_dedup import build_hamming_edges, find_near_duplicates
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    index_by_doc_id,
    collect_all,
    create_documents_df,
    generate_text,
    texts_by_id,
)

ORIGINAL = generate_text(1, 600).split()
ROWS = [
    *(
        (
            doc_id,
            " ".join([*ORIGINAL[: 7 * doc_id], "edit", *ORIGINAL[7 * doc_id + 1 :]]),
        )
        for doc_id in range(40)
    ),
    *((doc_id, generate_text(doc_id, 30)) for doc_id in range(100, 130)),
    (200, "two\nWORDS"),
    (201, "a b c d"),
    *EDGE_CASE_DOCUMENTS,
]


def generate_clustered_fingerprints(seed: int, count: int) -> np.ndarray:
    """Return distinct fingerprints within a small Hamming distance of one of three cluster centres."""
    rng = np.random.default_rng(seed)
    centres = np.array([0, 2**64 - 1, 0x5DEECE66D1234567], np.uint64)
    flip_masks = np.uint64(1) << rng.choice(
        rng.permutation(64)[:40], (count, 4)
    ).astype(np.uint64)
    return np.unique(
        rng.choice(centres, count) ^ np.bitwise_xor.reduce(flip_masks, axis=1)
    )


def connected_components(n_vertices: int, edges) -> list[int]:
    labels = np.arange(n_vertices)
    for left, right in edges:
        low, high = sorted([labels[left], labels[right]])
        labels[labels == high] = low
    return labels.tolist()


def brute_force_links(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )


def reference_simhash(text: bytes) -> int:
    words = text.lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


CLUSTERED_FINGERPRINTS = generate_clustered_fingerprints(0, 900)


@pytest.fixture(scope="module")
def results(spark):
    clustered_df = spark.createDataFrame(
        [(value,) for value in CLUSTERED_FINGERPRINTS.view(np.int64).tolist()],
        "fingerprint long",
    )
    return collect_all(
        spark,
        groups=lambda: find_near_duplicates(create_documents_df(spark, ROWS)),
        crowded=lambda: build_hamming_edges(clustered_df, 3, keys_per_task=80),
        empty=lambda: find_near_duplicates(create_documents_df(spark, [])),
    )


@pytest.mark.parametrize("budget", [0, 2, 3, 6])
def test_trie_join_returns_spanning_forest_of_brute_force_graph(budget):
    keys = np.random.default_rng(budget).permutation(
        generate_clustered_fingerprints(budget, 700)
    )
    members, roots = find_spanning_edges(
        keys, np.array([len(keys)]), np.array([False]), budget
    )
    assert connected_components(len(keys), zip(members, roots)) == connected_components(
        len(keys), brute_force_links(keys, budget)
    )
    assert len(members) < len(keys)


def test_splitting_oversized_nodes_preserves_connected_components(results):
    index_by_fingerprint = {
        value: i
        for i, value in enumerate(CLUSTERED_FINGERPRINTS.view(np.int64).tolist())
    }
    actual = connected_components(
        len(CLUSTERED_FINGERPRINTS),
        (
            (index_by_fingerprint[a], index_by_fingerprint[b])
            for a, b in results["crowded"]
        ),
    )
    assert actual == connected_components(
        len(CLUSTERED_FINGERPRINTS), brute_force_links(CLUSTERED_FINGERPRINTS, 3)
    )
    assert 3 < len(set(actual)) < len(CLUSTERED_FINGERPRINTS) - 100


def test_fingerprints_and_groups_match_brute_force(results):
    texts = texts_by_id(ROWS)
    ids = list(texts)
    fingerprints = np.array(
        [reference_simhash(text) for text in texts.values()], np.uint64
    )
    component_ids = [
        ids[root]
        for root in connected_components(len(ids), brute_force_links(fingerprints, 3))
    ]
    actual = {
        doc_id: (row.fingerprint % 2**64, row.component_id)
        for doc_id, row in index_by_doc_id(results["groups"]).items()
    }
    assert actual == dict(zip(ids, zip(fingerprints.tolist(), component_ids)))
    assert actual[9003] == (0, 9001) and len(set(component_ids)) < len(
        set(fingerprints)
    )


def test_empty_input_returns_no_rows(results):
    assert results["empty"] == []
