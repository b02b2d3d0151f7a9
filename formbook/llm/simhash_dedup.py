"""Near-duplicate detection with SimHash, using a self-join of binary tries to find similar fingerprints.

Two fingerprints within Hamming distance ``d`` match exactly on at least one of ``d + 1`` blocks. We therefore
build ``d + 1`` tries, each over the bits rotated to start at a different block, and require an exact match on
the first block. Below that block, nodes are traversed in pairs, and a pair is pruned once its distance exceeds ``d``.
Spark expands node pairs until each is small enough for one task, which finishes the traversal locally.
Fingerprints are deduplicated first, and each task returns a spanning forest rather than all of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import DOC_KEYS, select_keyed_texts, replicate_documents
from formbook.llm.kernels.arrays import flatten_lists, iter_chunk_slices
from formbook.llm.kernels.hamming_trie import KEY_BITS, find_spanning_edges
from formbook.operators.components import with_component
from formbook.operators.relational import alias_columns, union_all
from formbook.workspace import materialize, materialize_with_count

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15
KEY_BATCH_SIZE = 1 << 17
BITS_PER_TRIE_STEP = 4
_NODE_PAIR_KEY = ["trie", "low", "high"]


def simhash(text: bytes, shingle_words: int) -> bytes:
    """Return the SimHash as eight little-endian bytes. A bit is set if it is set in over half of the shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    bit_votes = np.zeros(KEY_BITS, np.int64)
    for hashes in batched(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)),
        SHINGLE_BATCH_SIZE,
    ):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8)).reshape(
            -1, KEY_BITS
        )
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return np.packbits(bit_votes > 0).tobytes()


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a non-null text column as a signed 64-bit integer."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(simhash(text.as_py(), shingle_words) for text in texts), "<i8"
            )
        )

    return simhash_udf(text.cast("binary"))


def _trie_node(depth: int) -> Column:
    """Return the ``depth``-bit prefix of ``key``, which identifies its trie node at that depth."""
    return F.col("key").bitwiseAND(F.lit(-1 << (KEY_BITS - depth)).cast("long"))


def _with_node_pair_key(df: DataFrame, depth: int) -> DataFrame:
    """Add ``low`` and ``high``, an order-independent key for each row's node and its ``partner`` node."""
    return df.withColumns(
        {
            "low": F.least(_trie_node(depth), "partner"),
            "high": F.greatest(_trie_node(depth), "partner"),
        }
    )


def _expand_partner_nodes(
    df: DataFrame, depth: int, next_depth: int, budget: int
) -> DataFrame:
    """Explode each row's ``partner`` into its descendants at ``next_depth`` within Hamming distance ``budget``."""
    df = df.withColumn("child", _trie_node(next_depth))
    children = df.groupBy("trie", _trie_node(depth).alias("partner")).agg(
        F.collect_set("child").alias("children")
    )
    children_in_range = F.filter(
        "children", lambda node: F.bit_count(node.bitwiseXOR(F.col("child"))) <= budget
    )
    joined = df.join(materialize(children), ["trie", "partner"])
    return joined.select(
        "trie", "key", "fingerprint", F.explode(children_in_range).alias("partner")
    )


def _find_subtree_edges(
    budget: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            batch["keys"].value_lengths().to_numpy(), KEY_BATCH_SIZE
        ):
            keys, group_sizes = flatten_lists(batch["keys"][chunk])
            fingerprints, _ = flatten_lists(batch["fingerprints"][chunk])
            is_cross_node = np.asarray(batch["across"][chunk])
            members, roots = find_spanning_edges(
                keys.view(np.uint64), group_sizes, is_cross_node, budget
            )
            yield pa.record_batch(
                {"a": fingerprints[members], "b": fingerprints[roots]}
            )


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int, keys_per_task: int = 200_000
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the graph of all pairs within ``max_distance`` bits.

    The ``fingerprint`` column of ``fingerprints`` must be unique. Node pairs with more than ``keys_per_task``
    fingerprints are split into pairs of descendants; this limit does not affect the connected components.
    """
    if not 0 <= max_distance < KEY_BITS or keys_per_task < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and keys_per_task at least 2"
        )
    depth = KEY_BITS // (max_distance + 1)
    rotations = [
        F.shiftleft("fingerprint", shift).bitwiseOR(
            F.shiftrightunsigned("fingerprint", -shift % KEY_BITS)
        )
        for shift in range(0, (max_distance + 1) * depth, depth)
    ]
    candidates = fingerprints.select(
        "fingerprint", F.posexplode(F.array(*rotations)).alias("trie", "key")
    )
    candidates = _with_node_pair_key(
        candidates.withColumn("partner", _trie_node(depth)), depth
    )
    small_pair_dfs = []
    while True:
        oversized_pairs, num_oversized = materialize_with_count(
            candidates.groupBy(*_NODE_PAIR_KEY)
            .count()
            .where(F.col("count") > keys_per_task)
        )
        if not num_oversized:
            break
        small_pair_dfs.append(
            candidates.join(oversized_pairs, _NODE_PAIR_KEY, "left_anti")
        )
        next_depth = min(depth + BITS_PER_TRIE_STEP, KEY_BITS)
        expanded = _expand_partner_nodes(
            candidates.join(oversized_pairs, _NODE_PAIR_KEY, "left_semi"),
            depth,
            next_depth,
            max_distance,
        )
        candidates, depth = (
            _with_node_pair_key(materialize(expanded), next_depth),
            next_depth,
        )

    members = F.collect_list(F.struct("key", "fingerprint")).alias("members")
    subtrees = (
        union_all([*small_pair_dfs, candidates])
        .groupBy(*_NODE_PAIR_KEY)
        .agg(members)
        .where("size(members) > 1")
    )
    tasks = subtrees.select(
        *alias_columns(
            keys="members.key", fingerprints="members.fingerprint", across="low <> high"
        )
    )
    return tasks.mapInArrow(
        partial(_find_subtree_edges, max_distance), "a long, b long"
    )


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    keys_per_task: int = 200_000,
) -> DataFrame:
    """Cluster documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns ``DOC_KEYS``, ``fingerprint`` and ``component_id`` (the smallest id in the cluster) for each document.
    Shingles cover the full text after ASCII lowercasing; a text shorter than ``shingle_words`` forms one shingle.
    Null and blank texts have fingerprint zero and are clustered like any other. A bit set in exactly half of the
    hashes resolves to zero. Duplicate rows count once, rows with a null id are dropped, other columns are
    ignored, and empty input produces empty output.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    hashed_docs = select_keyed_texts(docs).select(
        *DOC_KEYS, fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    )
    hashed_docs = materialize(hashed_docs.distinct())
    unique_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    edges = build_hamming_edges(unique_fingerprints, max_distance, keys_per_task)
    unique_fingerprints = materialize(
        with_component(unique_fingerprints, "fingerprint", edges)
    )
    component_ids = materialize(
        unique_fingerprints.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
    )
    fingerprint_components = unique_fingerprints.join(component_ids, "component")
    return hashed_docs.join(fingerprint_components, "fingerprint").select(
        *DOC_KEYS, "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, with all columns, for the lowest-id document in each ``find_near_duplicates`` cluster."""
    return replicate_documents(
        docs,
        find_near_duplicates(docs, **options),
        F.col("component_id") == F.col("doc_id"),
    )
