"""Find and collapse periodic runs: consecutive repeats of a phrase, as in spam or degenerate model output.

Each text is exploded into overlapping tiles, one set per octave of periods, and the tiles are repartitioned across
the cluster so that a long or highly repetitive text is processed by many tasks. Each tile yields run fragments,
which are merged by document and period. The texts themselves are shuffled only if they contain a run to collapse.
"""

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.llm.corpus import (
    DOC_KEYS,
    DOC_KEY_SCHEMA,
    WHITESPACE_CHAR_CLASS,
    select_keyed_texts,
    join_annotations,
)
from formbook.llm.kernels.arrays import to_list_array, iter_text_slices
from formbook.llm.kernels.period_tiles import (
    RunRule,
    split_into_tiles,
    find_run_fragments,
)
from formbook.llm.word_spans import count_covered_words, merge_spans, span, remove_spans
from formbook.operators.relational import alias_columns

RUNS_TYPE = "array<struct<start: int, period: int, length: int>>"
_FRAGMENT_COLUMNS = ["period", "start", "end"]


def _tile_batches(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"]):
            word_lists = pc.ascii_split_whitespace(
                pc.ascii_trim_whitespace(batch["text"][chunk])
            )
            word_ids = word_lists.flatten().dictionary_encode().indices
            lengths = word_lists.value_lengths().cast(pa.int64())
            for tiles in split_into_tiles(
                word_ids.to_numpy(), lengths.to_numpy(), rule
            ):
                yield (
                    batch.select(DOC_KEYS)[chunk]
                    .take(tiles.rows)
                    .append_column(
                        "octave", pa.array(np.full(len(tiles.rows), tiles.octave))
                    )
                    .append_column("boundary", pa.array(tiles.boundaries))
                    .append_column("words", to_list_array(tiles.words, tiles.sizes))
                )


def _solve(
    rule: RunRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_tiling = cache(rule.tiling)
    for batch in batches:
        tiles = zip(
            batch["words"],
            batch["boundary"].to_pylist(),
            map(get_tiling, batch["octave"].to_pylist()),
        )
        fragments = [
            (row, *fragment)
            for row, (words, boundary, tiling) in enumerate(tiles)
            for fragment in find_run_fragments(
                words.values.to_numpy().tolist(), boundary, tiling, rule
            )
        ]
        rows, *columns = (
            np.array(fragments, np.int32).reshape(-1, 1 + len(_FRAGMENT_COLUMNS)).T
        )
        yield pa.record_batch(
            [*batch.select(DOC_KEYS).take(rows).columns, *columns],
            [*DOC_KEYS, *_FRAGMENT_COLUMNS],
        )


def _merge_overlapping_fragments(fragments_df: DataFrame) -> DataFrame:
    """Merge overlapping fragments by document and period. A mismatch always separates fragments of different runs."""
    window = Window.partitionBy(*DOC_KEYS, "period").orderBy("start", "end")
    return (
        fragments_df.withColumn("opens", F.col("start") > F.lag("end").over(window))
        .withColumn("run", F.count_if("opens").over(window))
        .groupBy(*DOC_KEYS, "period", "run")
        .agg(
            *alias_columns(start="min(start)", length="max(end) - min(start) + period")
        )
    )


def find_periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Return ``DOC_KEYS`` and the ``start``, ``period`` and ``length``, in words, of every run in each full text.

    A run is a maximal span in which words one period apart are equal, which has no smaller period and which meets
    the thresholds in ``rule``. Periods have no upper limit, and runs may overlap or nest. Words are split on ASCII
    whitespace, compared exactly and indexed from 0. Null, empty and short texts have no runs. Duplicate rows count
    once, rows with a null id are dropped, extra columns are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    tile_schema = f"{DOC_KEY_SCHEMA}, octave long, boundary long, words array<int>"
    tiles_df = select_keyed_texts(docs).mapInArrow(
        partial(_tile_batches, rule), tile_schema
    )
    # Fix the partition count: periodic tiles compress so well that Spark would coalesce far too many into one task.
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    fragments_df = tiles_df.repartition(n_partitions).mapInArrow(
        partial(_solve, rule), f"{DOC_KEY_SCHEMA}, period int, start int, end int"
    )
    is_long_enough = F.col("length") >= F.greatest(
        F.lit(rule.min_words), F.col("period").cast("long") * rule.min_repeats
    )
    return (
        _merge_overlapping_fragments(fragments_df.distinct())
        .where(is_long_enough)
        .select(*DOC_KEYS, "start", "period", "length")
    )


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Collapse every run found by :func:`find_periodic_runs` to its first period.

    A word and its trailing whitespace are removed if it falls after the first period of any run containing it. Runs
    are detected on the original text. A text without runs is unchanged, and a null text becomes empty. Duplicate
    rows are preserved, rows with a null id are dropped, extra columns are ignored, and empty input produces empty
    output.

    Returns:
        ``DOC_KEYS``, ``runs`` (sorted by start and period), ``removed`` (the merged ranges of removed words),
        ``n_removed`` (the number of removed words) and the remaining ``text``.
    """
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("start", "period", "length"))
    ).alias("runs")
    texts_df = join_annotations(
        select_keyed_texts(docs),
        find_periodic_runs(docs, rule).groupBy(*DOC_KEYS).agg(sorted_runs),
    )
    repeat_spans = F.transform(
        "runs",
        lambda run: span(run["start"] + run["period"], run["start"] + run["length"]),
    )
    removed_spans = F.col("removed")
    return (
        texts_df.withColumn("runs", F.coalesce("runs", F.array().cast(RUNS_TYPE)))
        .withColumn("removed", merge_spans(repeat_spans))
        .select(
            *DOC_KEYS,
            "runs",
            "removed",
            *alias_columns(
                n_removed=count_covered_words(removed_spans),
                text=remove_spans(F.col("text"), removed_spans, WHITESPACE_CHAR_CLASS),
            ),
        )
    )
