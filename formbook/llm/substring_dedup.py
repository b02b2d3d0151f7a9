"""Substring deduplication: use suffix automata to remove long word spans that appear in an earlier document.

Matching every document against every shard of the corpus would be quadratic, so anchors act as blocking keys:

1. Each sliding window of words gets an anchor, a hash of part of the window. A window whose anchor appears in
   no other document is unique, which filters out most of the corpus.
2. The first document containing an anchor contributes the surrounding passage to a reference shard. Each shard is
   compiled into a suffix automaton. The automata are broadcast, or sort-merge joined if they are too large.
3. Passages from later documents are matched against their shard's automaton. Wherever the matching statistics
   reach the threshold, the maximal matched span is removed.
4. A window that is missing from the first document with its anchor may still be duplicated among later documents.
   These windows go through the same steps again, with the whole window as the anchor, until none remain.

Hashes are only used to route passages and the automata compare actual words, so hash collisions cannot change the
result. A frequent passage is added to the reference once, and its many lookups are spread across tasks to avoid skew.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from formbook.llm.corpus import (
    DOC_KEYS,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    deduplicate_and_join_annotations,
    shuffles_released,
)
from formbook.llm.kernels.anchors import compute_anchor_runs
from formbook.llm.kernels.arrays import iter_text_slices
from formbook.llm.kernels.suffix_automaton import (
    AUTOMATON_SCHEMA,
    SuffixAutomaton,
    build_automaton,
)
from formbook.operators.membership import probably_among
from formbook.operators.relational import alias_columns, first_per_key, union_all
from formbook.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Approximate number of words a task matches each time it loads an automaton.
WORDS_PER_BATCH = 1 << 17
# Approximate number of reference shards compiled per task.
SHARDS_PER_TASK = 24
# Key columns of a passage, a sequence of a document's words beginning at word offset ``start``.
_PASSAGE = [*DOC_KEYS, "start"]
_PASSAGE_SCHEMA = f"{DOC_KEY_SCHEMA}, start long"
_ANCHOR_SCHEMA = f"{_PASSAGE_SCHEMA}, first long, windows long, anchor long"
_ROUTED_SCHEMA = (
    f"{_PASSAGE_SCHEMA}, n_words long, home long, is_reference boolean, words binary"
)
_MATCHED_SCHEMA = f"{_PASSAGE_SCHEMA}, end long, words binary"
_RESULT_SCHEMA = f"{DOC_KEY_SCHEMA}, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text binary"
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def _flat_map_rows(
    df: DataFrame, size_col: str, map_row: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map ``map_row`` over the rows, in chunks containing a few megabytes of ``size_col``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch[size_col]):
                output_rows = [
                    output_row
                    for row in batch[chunk].to_pylist()
                    for output_row in map_row(row)
                ]
                yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _find_anchors(
    window: int, attempt: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    anchor_words = window if attempt else (window + 1) // 2
    for batch in batches:
        for chunk in iter_text_slices(batch["words"]):
            runs = compute_anchor_runs(
                batch["words"][chunk].to_pylist(), window, anchor_words, seed=attempt
            )
            passages = batch[chunk].select(_PASSAGE).take(runs.pop("row"))
            yield pa.record_batch(dict(zip(_PASSAGE, passages.columns)) | runs)


def _extract_passages(window: int, row: dict) -> Iterator[dict]:
    """Yield one passage for each run of consecutive windows with the same ``home`` and ``is_reference`` values."""
    merged_runs = []
    for start, num_windows, *route in zip(
        row["first"], row["windows"], row["home"], row["is_reference"]
    ):
        if merged_runs and merged_runs[-1][1:] == [start, *route]:
            merged_runs[-1][1] += num_windows
        else:
            merged_runs.append([start, start + num_windows, *route])
    words = row["words"].split()
    for start, stop, routing_key, is_reference in merged_runs:
        passage_words = words[start : stop + window - 1]
        metadata = {
            "start": row["start"] + start,
            "n_words": len(passage_words),
            "home": routing_key,
            "is_reference": is_reference,
        }
        yield row | metadata | {"words": b" ".join(passage_words)}


def _route_passages(
    passages: DataFrame, window: int, attempt: int, shard_words: int
) -> DataFrame:
    """Extract windows whose anchor occurs in multiple documents, and assign each a routing key.

    The key, ``home``, is a hash of the document id and position bucket of the anchor's first occurrence.
    """
    anchors = materialize(
        passages.mapInArrow(partial(_find_anchors, window, attempt), _ANCHOR_SCHEMA)
    )
    anchor_aggs = alias_columns(
        owner="min(doc_id)", latest="max(doc_id)", place="min_by(start + first, doc_id)"
    )
    # Materialize so that Spark can split the skewed join partitions of very frequent anchors across tasks.
    shared_anchors = materialize(
        anchors.groupBy("anchor").agg(*anchor_aggs).where("owner < latest")
    )
    routes = shared_anchors.select(
        "anchor",
        "owner",
        F.xxhash64("owner", F.floor(F.col("place") / shard_words)).alias("home"),
    )
    run_struct = F.struct(
        "first", "windows", "home", F.expr("doc_id = owner").alias("is_reference")
    )
    runs = (
        anchors.join(routes, "anchor")
        .groupBy(*_PASSAGE)
        .agg(F.sort_array(F.collect_set(run_struct)).alias("runs"))
    )
    runs, num_passages = materialize_with_count(runs)
    candidates = first_per_key(
        probably_among(passages, "doc_id", runs, num_passages), _PASSAGE, _PASSAGE
    )
    passage_runs = candidates.join(runs.hint("merge"), _PASSAGE)
    passage_runs = passage_runs.select(
        *_PASSAGE,
        "words",
        "runs.first",
        "runs.windows",
        "runs.home",
        "runs.is_reference",
    )
    return _flat_map_rows(
        passage_runs, "words", partial(_extract_passages, window), _ROUTED_SCHEMA
    )


def _build_shard_automaton(shard: pa.Table) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {"shard": shard["shard"][0].as_py()}
            | build_automaton(shard["words"].to_pylist())
        ]
    )


def _match_passage_batch(window: int, row: dict) -> Iterator[dict]:
    """Yield each passage's maximal matched spans (with null ``words``) and its runs of unmatched windows."""
    automaton = SuffixAutomaton(row["vocabulary"], row["states"], row["edges"])
    for passage, text in zip(row["passages"], row["words"].split(b"\n")):
        words = text.split()
        is_matched = automaton.matching_statistics(words)[window - 1 :] >= window
        boundaries = [
            0,
            *(np.flatnonzero(is_matched[1:] != is_matched[:-1]) + 1).tolist(),
            len(is_matched),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            word_end = stop + window - 1
            unmatched_words = (
                None if is_matched[start] else b" ".join(words[start:word_end])
            )
            yield passage | {
                "start": passage["start"] + start,
                "end": passage["start"] + word_end,
                "words": unmatched_words,
            }


def _match_passages(
    routed_passages: DataFrame, num_shards: int, window: int, broadcast_bytes: int
) -> DataFrame:
    routed_passages = routed_passages.withColumn(
        "shard", F.pmod("home", F.lit(num_shards))
    )
    # Building automata is expensive relative to the input size, so Spark must not coalesce these partitions by size.
    num_partitions = max(
        min(num_shards, routed_passages.sparkSession.sparkContext.defaultParallelism),
        num_shards // SHARDS_PER_TASK,
    )
    reference_passages = (
        routed_passages.where("is_reference")
        .select("shard", "words")
        .repartition(num_partitions, "shard")
    )
    automata, metrics = materialize_with_metrics(
        reference_passages.groupBy("shard").applyInArrow(
            _build_shard_automaton, f"shard long, {AUTOMATON_SCHEMA}"
        ),
        size=F.expr("sum(length(vocabulary) + length(states) + length(edges))"),
    )

    query_passages = routed_passages.where("NOT is_reference")
    batch_counts = query_passages.groupBy("shard").agg(
        F.ceil(F.sum("n_words") / WORDS_PER_BATCH).alias("bundles")
    )
    batch_id = F.pmod(F.xxhash64(*_PASSAGE), F.col("bundles")) * num_shards + F.col(
        "shard"
    )
    passage_list = F.collect_list(
        F.struct(*alias_columns(passage=F.struct(*_PASSAGE), words="string(words)"))
    )
    query_batches = (
        query_passages.join(materialize(batch_counts), "shard")
        .groupBy(batch_id.alias("bundle"))
        .agg(passage_list.alias("all"))
    )
    query_batches = query_batches.select(
        *alias_columns(
            shard=F.col("bundle") % num_shards,
            passages="all.passage",
            words=F.array_join("all.words", "\n").cast("binary"),
        )
    )
    joined = query_batches.join(
        automata.hint("broadcast" if metrics["size"] <= broadcast_bytes else "merge"),
        "shard",
    )
    return _flat_map_rows(
        joined, "words", partial(_match_passage_batch, window), _MATCHED_SCHEMA
    )


def find_repeated_spans(
    docs: DataFrame,
    *,
    min_words: int = 50,
    shard_words: int = 1 << 14,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``DOC_KEYS``, ``start`` and ``end`` for word ranges that cover exactly the repeated windows.

    A window is ``min_words`` consecutive words. It is repeated if the same word sequence appears in a document
    with a smaller id. Ranges are half-open and may overlap.

    Args:
        docs: The corpus.
        min_words: Minimum length of a repeated span, in words.
        shard_words: Target size of a reference shard, in words. Does not affect which words are covered.
        broadcast_bytes: Broadcast threshold for the total size of the automata. Does not affect which words are covered.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    passages = select_keyed_texts(docs).select(
        *DOC_KEYS, *alias_columns(start="0L", words="binary(text)")
    )
    span_dfs = [
        passages.select(*_PASSAGE, F.col("start").alias("end")).where(F.lit(False))
    ]
    with shuffles_released(docs.sparkSession):
        while True:
            routed_passages = _route_passages(
                passages, min_words, len(span_dfs) - 1, shard_words
            )
            routed_passages, reference_metrics = materialize_with_metrics(
                routed_passages, words=F.expr("sum(IF(is_reference, n_words, 0))")
            )
            if not reference_metrics["words"]:
                return union_all(span_dfs)
            match_results = _match_passages(
                routed_passages,
                -(-reference_metrics["words"] // shard_words),
                min_words,
                broadcast_bytes,
            )
            match_results, unmatched_metrics = materialize_with_metrics(
                match_results, passages=F.count("words")
            )
            span_dfs.append(match_results.where("words IS NULL").drop("words"))
            if not unmatched_metrics["passages"]:
                return union_all(span_dfs)
            passages = match_results.where("words IS NOT NULL").drop("end")


def _merge_spans(spans: Iterable[dict]) -> list[dict]:
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged


def _remove_spans_from_row(row: dict) -> Iterator[dict]:
    text = row["text"]
    removed_spans = _merge_spans(row["spans"] or [])
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [
        0,
        *(
            word_starts[span[bound]]
            for span in removed_spans
            for bound in ("start", "end")
        ),
        len(text),
    ]
    yield row | {
        "n_words": len(word_starts) - 1,
        "n_removed": sum(span["end"] - span["start"] for span in removed_spans),
        "removed": removed_spans,
        "text": b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
    }


def remove_repeated_spans(docs: DataFrame, **options) -> DataFrame:
    """Remove the words covered by ``find_repeated_spans`` from each document, along with their trailing whitespace.

    Returns ``DOC_KEYS``, ``n_words``, ``n_removed``, ``removed`` (the maximal word ranges) and the remaining
    ``text`` for each document. Words are split on ASCII whitespace and compared exactly. Matching uses the full
    original texts, and repeats within a single document are kept. Nothing is removed from null, empty or short
    texts. Duplicate rows count once, rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output.
    """
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    spans = find_repeated_spans(docs, **options).groupBy(*DOC_KEYS).agg(sorted_spans)
    texts = deduplicate_and_join_annotations(
        select_keyed_texts(docs), spans
    ).withColumn("text", F.col("text").cast("binary"))
    cleaned_docs = _flat_map_rows(texts, "text", _remove_spans_from_row, _RESULT_SCHEMA)
    return cleaned_docs.withColumn("text", F.col("text").cast("string"))
