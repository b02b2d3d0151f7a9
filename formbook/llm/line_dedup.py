"""Corpus-wide line deduplication that shuffles line hashes instead of text.

Line hashes are range-partitioned and sorted by hash, document and position, so each task sees a line's
occurrences consecutively, earliest first, and flags duplicates in one streaming pass. A hash can span several
partitions, which avoids skew from very common lines; the first and last hash of each batch are resolved
afterwards by an aggregation. The result is a run-length encoded bitmap for each document.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import (
    DOC_KEYS,
    DOC_KEY_SCHEMA,
    ASCII_WHITESPACE,
    ascii_lower,
    select_keyed_texts,
    deduplicate_by_doc_key,
    deduplicate_and_join_annotations,
)
from formbook.operators.relational import alias_columns
from formbook.workspace import materialize

_OCCURRENCE_KEYS = [*DOC_KEYS, "position"]
_FLAGGED_LINE_SCHEMA = f"{DOC_KEY_SCHEMA}, position int, line_hash binary, first_in_document boolean, unsettled boolean"


def _hash_lines(min_length: int) -> Column:
    """Return a 128-bit hash of each normalized line of ``text``, or null if it is shorter than ``min_length``."""
    keys = F.transform(
        F.split(ascii_lower(F.col("text")), "\n"),
        lambda line: F.btrim(line, F.lit(ASCII_WHITESPACE)),
    )
    return F.transform(
        keys, lambda key: F.when(F.length(key) >= min_length, F.unhex(F.md5(key)))
    )


def _detect_value_changes(
    batch: pa.RecordBatch, prev_row: dict, col_name: str
) -> np.ndarray:
    values = batch[col_name]
    return np.concatenate(
        [
            [values[0].as_py() != prev_row.get(col_name)],
            pc.not_equal(values[1:], values[:-1]),
        ]
    )


def _flag_sorted_duplicates(
    min_documents: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the occurrences to drop, plus those whose hash may span batches, which are flagged ``unsettled``."""
    prev_row = {}
    for batch in filter(len, batches):
        is_first = _detect_value_changes(batch, prev_row, "line_hash")
        is_first_in_doc = (
            is_first
            | _detect_value_changes(batch, prev_row, "doc_id")
            | _detect_value_changes(batch, prev_row, "text_key")
        )
        group_ids = np.cumsum(is_first)
        is_unresolved = (group_ids == group_ids[0]) | (group_ids == group_ids[-1])
        should_drop = (
            np.bincount(group_ids, is_first_in_doc)[group_ids] >= min_documents
        ) & ~(is_first & keep_first)
        flagged_batch = batch.append_column(
            "first_in_document", pa.array(is_first_in_doc)
        )
        yield flagged_batch.append_column("unsettled", pa.array(is_unresolved)).filter(
            should_drop | is_unresolved
        )
        prev_row = batch[-1:].to_pylist()[0]


def _find_lines_to_drop(
    hashed_df: DataFrame, min_documents: int, keep_first: bool
) -> DataFrame:
    occurrences_df = hashed_df.select(
        *DOC_KEYS, F.posexplode("hashes").alias("position", "line_hash")
    )
    sorted_df = (
        occurrences_df.where("line_hash IS NOT NULL")
        .repartitionByRange("line_hash", "doc_id")
        .sortWithinPartitions("line_hash", *_OCCURRENCE_KEYS)
    )
    flagged_df = materialize(
        sorted_df.mapInArrow(
            partial(_flag_sorted_duplicates, min_documents, keep_first),
            _FLAGGED_LINE_SCHEMA,
        )
    )

    unresolved_df = flagged_df.where("unsettled")
    occurrence_key = F.struct(*_OCCURRENCE_KEYS)
    agg_cols = alias_columns(
        holders="count_if(first_in_document)", first=F.min(occurrence_key)
    )
    hash_stats_df = unresolved_df.groupBy("line_hash").agg(*agg_cols)
    frequent_df = unresolved_df.join(
        materialize(hash_stats_df.where(F.col("holders") >= min_documents)), "line_hash"
    )
    resolved_drops_df = (
        frequent_df.where(occurrence_key != F.col("first"))
        if keep_first
        else frequent_df
    )
    return (
        flagged_df.where("NOT unsettled")
        .select(*_OCCURRENCE_KEYS)
        .union(resolved_drops_df.select(*_OCCURRENCE_KEYS))
    )


def compute_keep_bitmaps(
    docs: DataFrame,
    *,
    min_documents: int = 1,
    keep_first: bool = True,
    min_length: int = 1,
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    The full text is split on line feeds; a null or empty text counts as one empty line. A line's deduplication key
    is the line with ASCII whitespace trimmed and A-Z lowercased. Duplicate rows count once, rows with a null id
    are dropped, extra columns are ignored, and empty input produces empty output.

    Args:
        docs: The corpus.
        min_documents: Only drop lines whose key occurs in at least this many documents.
        keep_first: Whether to keep the first occurrence of such a key, ordered by document id and then position.
        min_length: Lines whose key has fewer code points than this are always kept.

    Returns:
        ``DOC_KEYS``, ``n_lines``, ``n_dropped`` and ``keep_runs``, the bitmap encoded as the lengths of alternating
        runs of kept and dropped lines. It starts and ends with a kept run, either of which may be empty.
    """
    hashed_df = select_keyed_texts(docs).select(
        *DOC_KEYS, _hash_lines(min_length).alias("hashes")
    )
    hashed_df = materialize(deduplicate_by_doc_key(hashed_df))
    dropped_df = _find_lines_to_drop(hashed_df, min_documents, keep_first)
    positions_df = dropped_df.groupBy(*DOC_KEYS).agg(
        F.collect_list("position").alias("dropped")
    )

    next_positions = F.transform("dropped", lambda position: position + 1)
    run_boundaries = F.sort_array(
        F.concat(
            F.array_except("dropped", next_positions),
            F.array_except(next_positions, "dropped"),
        )
    )
    changed_df = positions_df.select(
        *DOC_KEYS, *alias_columns(n_dropped=F.size("dropped"), flips=run_boundaries)
    )
    all_docs_df = hashed_df.select(*DOC_KEYS, F.size("hashes").alias("n_lines")).join(
        changed_df, DOC_KEYS, "left"
    )

    run_boundaries = F.coalesce("flips", F.array())
    starts = F.array_prepend(run_boundaries, 0)
    ends = F.array_append(run_boundaries, F.col("n_lines"))
    run_lengths = F.zip_with(starts, ends, lambda start, end: end - start)
    count_cols = alias_columns(
        n_lines="bigint(n_lines)", n_dropped="bigint(coalesce(n_dropped, 0))"
    )
    return all_docs_df.select(*DOC_KEYS, *count_cols, run_lengths.alias("keep_runs"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return the ``compute_keep_bitmaps`` columns plus ``text``, each document's kept lines joined by line feeds.

    Only texts with dropped lines are shuffled. A document without a bitmap is unchanged, and a null text becomes
    empty. Duplicate rows count once, rows with a null id are dropped, extra columns are ignored, and empty input
    produces empty output.
    """
    changed_df = bitmaps.where("n_dropped > 0").select(
        *DOC_KEYS, "n_lines", "n_dropped", "keep_runs"
    )
    lines = F.split("text", "\n")
    keep_mask = F.flatten(
        F.transform(
            "keep_runs",
            lambda length, run_index: F.array_repeat(run_index % 2 == 0, length),
        )
    )
    deduplicated_text = F.array_join(F.zip_with(keep_mask, lines, F.when), "\n")
    output_cols = alias_columns(
        n_lines=F.coalesce("n_lines", F.size(lines)),
        n_dropped=F.zeroifnull("n_dropped"),
        keep_runs=F.coalesce("keep_runs", F.array(F.size(lines))),
        text=F.coalesce(deduplicated_text, "text"),
    )
    return deduplicate_and_join_annotations(
        select_keyed_texts(docs), changed_df
    ).select(*DOC_KEYS, *output_cols)
