"""Document schema conventions and helpers shared by the corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Other columns are only read when an operator
explicitly names them, so they cannot cause name collisions. Null text is treated as an empty string.

Operators that compare documents identify them by ``DOC_KEYS``: the id and a hash of the text. Duplicate rows
count as one document, two different texts with the same id count as two, and rows with a null id are dropped.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.membership import (
    certainly_not_among,
    fits_in_bloom_filter,
    probably_among,
    with_bloom_lookup,
)
from formbook.operators.relational import first_per_key
from formbook.session import limit_arrow_batches
from formbook.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

DOC_KEYS = ["doc_id", "text_key"]
DOC_KEY_SCHEMA = "doc_id long, text_key int"
# ASCII whitespace, as literal characters and as the body of a regex character class.
ASCII_WHITESPACE = " \t\n\v\f\r"
WHITESPACE_CHAR_CLASS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHAR_CLASS}]+"
# Matches any whitespace run except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))"
# Sentinel copy count. Adding it alongside an id's real count makes the Bloom lookup ambiguous, forcing a join.
_UNDECIDED = -1
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def collapse_spaces(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so that expensive text processing uses them all.

    Also sets an Arrow batch size limit on the session, unless one is already configured.
    """
    limit_arrow_batches(df.sparkSession)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)


def select_with_doc_keys(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``DOC_KEYS`` and ``columns`` from rows with a non-null id."""
    key_cols = F.col("doc_id").cast("long").alias("doc_id"), F.hash(
        text_or_empty()
    ).alias("text_key")
    return docs.where(F.col("doc_id").isNotNull()).select(*key_cols, *columns)


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEYS`` and ``text`` (null as empty) from rows with a non-null id, without deduplicating."""
    return repartition_if_small(
        select_with_doc_keys(docs, text_or_empty().alias("text"))
    )


def deduplicate_by_doc_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``DOC_KEYS`` value. Rows are partially deduplicated before the shuffle."""
    return first_per_key(df, DOC_KEYS, DOC_KEYS)


def join_annotations(rows: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join ``annotations``, which cover a subset of the documents, on ``DOC_KEYS``.

    A bounded-size Bloom filter lets nearly all unannotated rows bypass the join and avoid the shuffle.
    """
    annotations, count = materialize_with_count(annotations)
    candidates, unmatched = (
        filter_fn(rows, "doc_id", annotations, count)
        for filter_fn in (probably_among, certainly_not_among)
    )
    return candidates.join(annotations.hint("merge"), DOC_KEYS, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def deduplicate_and_join_annotations(
    rows: DataFrame, annotations: DataFrame
) -> DataFrame:
    """Like :func:`join_annotations`, but also deduplicate rows by ``DOC_KEYS``.

    Only annotated rows, rows with duplicate ids, and the few Bloom filter false positives are shuffled.
    """
    annotations = materialize(annotations)
    duplicate_ids = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    ids_to_shuffle, count = materialize_with_count(
        annotations.select("doc_id").union(duplicate_ids)
    )
    candidates, unmatched = (
        filter_fn(rows, "doc_id", ids_to_shuffle, count)
        for filter_fn in (probably_among, certainly_not_among)
    )
    joined = deduplicate_by_doc_key(candidates).join(
        annotations.hint("merge"), DOC_KEYS, "left"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _replicate_rows(rows: DataFrame) -> DataFrame:
    return (
        rows.where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def _join_on_doc_keys(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    deduplicated = first_per_key(
        rows, DOC_KEYS, [F.col("row").dropFields("text").cast("string")]
    )
    return deduplicated.join(copy_counts.where("copies > 0"), DOC_KEYS)


def replicate_documents(
    docs: DataFrame, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Return each document's row ``copies`` times, with exactly the columns of ``docs``.

    ``copies`` is a small integer or boolean expression over ``decisions``, which has one row per ``DOC_KEYS``
    value. If duplicate rows differ in other columns, the one whose values sort first as a string is kept.

    A bounded-size Bloom filter applies the decisions during the scan, so only rows with duplicate ids and the few
    with ambiguous lookups are shuffled. Falls back to joining all rows if the corpus is too large for the filter.
    """
    copy_counts = decisions.select(
        *DOC_KEYS, F.zeroifnull(copies.cast("int")).alias("copies")
    )
    copy_counts, metrics = materialize_with_metrics(
        copy_counts, count=F.count("*"), choices=F.collect_set("copies")
    )
    rows = select_with_doc_keys(docs, F.struct("*").alias("row"))
    if not fits_in_bloom_filter(metrics["count"]):
        return _replicate_rows(_join_on_doc_keys(rows, copy_counts))

    duplicate_ids = (
        rows.groupBy("doc_id")
        .count()
        .where("count > 1")
        .select("doc_id", F.lit(_UNDECIDED))
    )
    entries = copy_counts.select("doc_id", "copies").union(duplicate_ids)
    annotated = with_bloom_lookup(
        rows,
        "doc_id",
        entries,
        metrics["count"],
        "copies",
        [_UNDECIDED, *metrics["choices"]],
    )
    return _replicate_rows(annotated).union(
        _replicate_rows(
            _join_on_doc_keys(
                annotated.where("copies IS NULL").drop("copies"), copy_counts
            )
        )
    )


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files as soon as each write finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)
