"""Exact deduplication by progressive refinement: length, then a prefix hash, then the full hash.

The first scan computes each text's length and prefix hash. A document with a unique length, or a unique
length and prefix, cannot be a duplicate. Only the remaining candidates are read again and hashed in full.
Texts are never shuffled, and duplicate groups are reduced with partial aggregation. The aggregates are
materialized before being joined back, since only then can Spark split a skewed group across tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import (
    DOC_KEYS,
    collapse_spaces,
    select_keyed_texts,
    replicate_documents,
)
from formbook.operators.membership import probably_among
from formbook.operators.relational import alias_columns
from formbook.workspace import materialize, materialize_with_count


def _filter_duplicate_keys(fingerprints: DataFrame, *keys: str) -> DataFrame:
    duplicate_keys = materialize(fingerprints.groupBy(*keys).count().where("count > 1"))
    return fingerprints.join(duplicate_keys, list(keys), "left_semi")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalise: Callable[[Column], Column] = collapse_spaces,
    prefix_bytes: int = 128
) -> DataFrame:
    """Group documents whose texts are equal after ``normalise``, and mark the smallest id in each group as kept.

    Returns ``DOC_KEYS``, ``keep_id``, ``group_size`` and ``kept`` for every document. Null and empty texts
    form one group, and texts are compared in full regardless of length. Duplicate rows count once, rows with
    a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    texts = select_keyed_texts(docs)
    content = normalise(F.col("text")).cast("binary").alias("content")
    fingerprint_cols = alias_columns(
        length=F.length("content"),
        prefix_hash=F.xxhash64(F.substring("content", 1, prefix_bytes)),
    )
    fingerprints = materialize(
        texts.select(*DOC_KEYS, content).select(*DOC_KEYS, *fingerprint_cols).distinct()
    )

    same_length = materialize(_filter_duplicate_keys(fingerprints, "length"))
    candidate_ids, count = materialize_with_count(
        _filter_duplicate_keys(same_length, "length", "prefix_hash").select("doc_id")
    )

    # Bloom filter false positives are harmless: a unique document also has a unique digest.
    candidate_texts = probably_among(texts, "doc_id", candidate_ids, count)
    digests = materialize(
        candidate_texts.select(
            *DOC_KEYS, F.unhex(F.sha2(content, 256)).alias("digest")
        ).distinct()
    )
    groups = digests.groupBy("digest").agg(
        *alias_columns(keep_id="min(doc_id)", group_size="count(*)")
    )
    duplicates = digests.join(materialize(groups.where("group_size > 1")), "digest")

    keep_id = F.coalesce("keep_id", "doc_id")
    decision_cols = alias_columns(
        keep_id=keep_id,
        group_size="coalesce(group_size, 1)",
        kept=keep_id == F.col("doc_id"),
    )
    return fingerprints.join(duplicates, DOC_KEYS, "left").select(
        *DOC_KEYS, *decision_cols
    )


def drop_exact_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return one row, with all its columns, for each document that :func:`find_exact_duplicates` marks as kept."""
    return replicate_documents(
        docs, find_exact_duplicates(docs, **options), F.col("kept")
    )
