"""Benchmark decontamination: find test items in training documents, and remove the passages or the documents.

The hashes of the items' normalised n-grams are broadcast as a set. Documents are scanned map-side, and only windows
whose hash is in the set are emitted as candidates. Candidates are verified by joining on the n-gram text, which also
supplies the item ids, so hash collisions never cause false positives. Texts without a match avoid the shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import (
    DOC_KEYS,
    ascii_lower,
    select_with_doc_keys,
    select_keyed_texts,
    text_or_empty,
    join_annotations,
)
from formbook.llm.kernels.arrays import to_list_array, iter_text_slices
from formbook.llm.kernels.window_hashes import HashSet, NormalizedTexts
from formbook.llm.word_spans import (
    SPANS_TYPE,
    count_covered_words,
    merge_spans,
    remove_spans,
)
from formbook.operators.relational import alias_columns, union_all
from formbook.workspace import materialize, materialize_with_metrics

NGRAM_WORDS = 10
# Maximum hashes per broadcast set (96 MB). Larger benchmarks are split into several sets, with one scan per set.
MAX_HASHES_PER_SET = 8_000_000
# Broadcast threshold for the verification join. N-gram tables larger than this use a sort-merge join.
VERIFYING_BYTES = 32 << 20
# All non-alphanumeric ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_ROW_OVERHEAD_BYTES = 48
_SCAN_RESULT_TYPE = "struct<n_words: long, suspects: array<struct<start: int, end: int, ngram: binary>>>"


def _hash_ngrams(ngrams: pa.Array) -> pa.Array:
    def hash_chunk(chunk: slice) -> np.ndarray:
        normalized = NormalizedTexts(ngrams[chunk])
        return normalized.hashes(
            normalized.first_words[:-1], normalized.first_words[1:]
        )

    return pa.array(
        np.concatenate(list(map(hash_chunk, iter_text_slices(ngrams)))).view(np.int64)
    )


def extract_benchmark_ngrams(
    benchmark: DataFrame, ngram_words: int = NGRAM_WORDS
) -> DataFrame:
    """Return each item's distinct n-grams: ``item_id``, ``ngram``, its ``width`` in words and its ``hash``.

    An item with fewer than ``ngram_words`` words yields one shorter n-gram, and an item with no words yields none.
    """
    if ngram_words < 1:
        raise ValueError("an n-gram needs at least one word")
    words = F.regexp_extract_all(
        ascii_lower(text_or_empty()), F.lit(f"[^{SEPARATORS}]+"), 0
    )
    ngrams_expr = "transform(sequence(1, size(words) - width + 1), at -> binary(array_join(slice(words, at, width), ' ')))"
    return (
        benchmark.select("item_id", words.alias("words"))
        .where("size(words) > 0")
        .withColumn("width", F.least(F.size("words"), F.lit(ngram_words)))
        .selectExpr("item_id", f"explode({ngrams_expr}) AS ngram", "width")
        .distinct()
        .withColumn("hash", F.arrow_udf(_hash_ngrams, "long")("ngram"))
    )


def _broadcast_hash_sets(
    ngrams: DataFrame, count: int, set_hashes: int
) -> Iterator[Broadcast]:
    """Split the hashes of up to ``count`` n-grams into sets of at most ``set_hashes``, and broadcast each in turn."""
    hashes = ngrams.select("hash").distinct()
    n_sets = 1
    max_set_size = count
    while max_set_size > set_hashes:
        n_sets = n_sets * max_set_size // set_hashes + 1
        max_set_size = (
            hashes.groupBy(F.pmod("hash", F.lit(n_sets)))
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    for bucket in range(n_sets):
        bucket_hashes = (
            hashes.where(F.pmod("hash", F.lit(n_sets)) == bucket)
            .toArrow()["hash"]
            .to_numpy()
        )
        # Broadcasts do not ship class definitions, so serialize the set as plain arrays.
        broadcast_set = ngrams.sparkSession.sparkContext.broadcast(
            tuple(HashSet.of(bucket_hashes.view(np.uint64)))
        )
        yield broadcast_set
        broadcast_set.destroy()


def _scan(broadcast_set: Broadcast, widths: Sequence[int]) -> Column:
    """Count each text's words and list the candidate windows whose hash is in ``broadcast_set``."""

    def scan_chunk(texts: pa.Array) -> pa.Array:
        normalized = NormalizedTexts(texts)
        matches = np.hstack(
            [
                np.zeros((3, 0), np.int64),
                *normalized.windows_in(HashSet(*broadcast_set.value), widths),
            ]
        )
        text_indices, starts, ends = matches[:, np.argsort(matches[0], kind="stable")]
        relative_spans = (
            np.stack([starts, ends]) - normalized.first_words[text_indices]
        ).astype(np.int32)
        windows = pa.StructArray.from_arrays(
            [*relative_spans, normalized.spelled(starts, ends)],
            ["start", "end", "ngram"],
        )
        candidates = to_list_array(
            windows, np.bincount(text_indices, minlength=len(texts))
        )
        return pa.StructArray.from_arrays(
            [np.diff(normalized.first_words), candidates], ["n_words", "suspects"]
        )

    @F.arrow_udf(_SCAN_RESULT_TYPE)
    def scan_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [scan_chunk(texts[chunk]) for chunk in iter_text_slices(texts)]
        )

    return scan_udf("text").alias("scan")


def _search(
    docs: DataFrame, benchmark: DataFrame, ngram_words: int, set_hashes: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every row, and ``spans`` and ``item_ids`` for every document with a match."""
    row_bytes = (
        F.length("ngram")
        + F.zeroifnull(F.octet_length(F.col("item_id").cast("string")))
        + _ROW_OVERHEAD_BYTES
    )
    metric_exprs = {
        "count": F.count("*"),
        "size": F.zeroifnull(F.sum(row_bytes)),
        "widths": F.collect_set("width"),
    }
    ngrams, metrics = materialize_with_metrics(
        extract_benchmark_ngrams(benchmark, ngram_words), **metric_exprs
    )
    texts = select_keyed_texts(docs)
    scans = [
        materialize(
            texts.select(*DOC_KEYS, _scan(broadcast_set, metrics["widths"])).select(
                *DOC_KEYS, "scan.*"
            )
        )
        for broadcast_set in _broadcast_hash_sets(ngrams, metrics["count"], set_hashes)
    ]
    candidates = union_all(
        scan.select(*DOC_KEYS, F.inline("suspects")) for scan in scans
    )
    item_ngrams = ngrams.select("ngram", "item_id").hint(
        "broadcast" if metrics["size"] <= VERIFYING_BYTES else "merge"
    )
    verified = candidates.join(item_ngrams, "ngram")
    aggregations = alias_columns(
        spans="collect_set(struct(start, end))",
        item_ids="sort_array(collect_set(item_id))",
    )
    hits = (
        verified.groupBy(*DOC_KEYS)
        .agg(*aggregations)
        .withColumn("spans", merge_spans(F.col("spans")))
    )
    return scans[0].select(*DOC_KEYS, "n_words"), hits


def _join_ngram_hits(rows: DataFrame, hits: DataFrame) -> DataFrame:
    defaults = {
        "spans": F.array().cast(SPANS_TYPE),
        "item_ids": F.array().cast(hits.schema["item_ids"].dataType),
    }
    annotated = join_annotations(rows, hits).withColumns(
        {name: F.coalesce(name, default) for name, default in defaults.items()}
    )
    return annotated.withColumn("n_hit", count_covered_words(F.col("spans")))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    ngram_words: int = NGRAM_WORDS,
    set_hashes: int = MAX_HASHES_PER_SET,
) -> DataFrame:
    """Flag the words covered by any n-gram from ``benchmark``, scanning the full text of each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII alphanumeric or non-ASCII characters,
    and matching ignores ASCII case. An item with fewer than ``ngram_words`` words must match in full. Null and empty
    texts have no words in either input. Items with the same id count as one, and an item with a null id flags words
    but is omitted from ``item_ids``. Duplicate documents each get a result row, documents with a null id are
    dropped, and other columns are ignored. Empty ``docs`` gives empty output, and an empty benchmark flags nothing.

    Returns:
        ``DOC_KEYS``, ``n_words``, the merged ranges of matched words (``spans``), the matching ``item_ids``,
        and the number of words in those ranges (``n_hit``).
    """
    return _join_ngram_hits(*_search(docs, benchmark, ngram_words, set_hashes))


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    ngram_words: int = NGRAM_WORDS,
    set_hashes: int = MAX_HASHES_PER_SET,
) -> DataFrame:
    """Remove the words flagged by :func:`find_contamination`, along with their trailing punctuation and whitespace.

    Returns ``DOC_KEYS``, the remaining ``text`` in its original case, ``spans``, ``item_ids`` and ``n_hit``. Clean
    texts are unchanged and null texts become empty; other edge cases are handled as in :func:`find_contamination`.
    """
    _, hits = _search(docs, benchmark, ngram_words, set_hashes)
    annotated = _join_ngram_hits(select_keyed_texts(docs), hits)
    return annotated.withColumn(
        "text", remove_spans(F.col("text"), F.col("spans"), SEPARATORS)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    tolerated_words: int = 0,
    ngram_words: int = NGRAM_WORDS,
    set_hashes: int = MAX_HASHES_PER_SET,
) -> DataFrame:
    """Keep the rows in which :func:`find_contamination` flags at most ``tolerated_words``, with all their columns.

    Null texts and duplicate rows are preserved, and rows with a null id are dropped.
    """
    _, hits = _search(docs, benchmark, ngram_words, set_hashes)
    annotated = _join_ngram_hits(
        select_with_doc_keys(docs, F.struct("*").alias("row")), hits
    )
    return annotated.where(F.col("n_hit") <= tolerated_words).select("row.*")
