"""Mix data sources to target weights using balanced sampling.

A source's target sets its sampling rate, the expected number of copies of each document. The integer part of
the rate is applied deterministically. The fractional part is sampled with the cube method, balanced on both
the source's word count and its document count. The flight phase runs on small cells (hash buckets) regardless of
source size. Undecided documents are merged into new cells and the flight phase repeats, until each source
is reduced to one small landing phase.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.corpus import (
    DOC_KEYS,
    WORD_PATTERN,
    select_with_doc_keys,
    repartition_if_small,
    replicate_documents,
    text_or_empty,
)
from formbook.llm.kernels.cube_method import run_flight_phase, run_landing_phase
from formbook.operators.relational import alias_columns, union_all
from formbook.operators.running import with_running_sums
from formbook.workspace import materialize, materialize_with_metrics

DOCUMENTS_PER_CELL = 256
LANDING_PHASE_DOCUMENTS = 8
CELLS_PER_MERGE = DOCUMENTS_PER_CELL // LANDING_PHASE_DOCUMENTS

# Adds a ``weight`` column to a DataFrame with one row per source: ``source``, ``source_size``, ``documents``, ``source_key``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key ``None`` matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(default))))

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        partitioned = materialize(
            sources.repartitionByRange("source_key").withColumn(
                "stretch", F.spark_partition_id()
            )
        )
        ranked = with_running_sums(
            partitioned, [], F.col("stretch"), ["source_key"], rank=F.lit(1)
        )
        weight = F.lit([float(weight) for weight in pattern])[
            ((F.col("rank") - 1) % len(pattern)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return add_weights


def _allocate_budget(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate ``budget`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def _run_flight_phase(
    candidates: DataFrame, seed: Sequence[int], landing: bool
) -> DataFrame:
    def sample_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by(
            [("size", "descending"), *((name, "ascending") for name in DOC_KEYS)]
        )
        sizes = cell["size"].to_numpy()
        rng = np.random.default_rng([*seed, cell["doc_id"][0].as_py() % 2**64])
        inclusion_probs = run_flight_phase(
            cell["chance"].to_numpy(), sizes, LANDING_PHASE_DOCUMENTS, rng
        )
        inclusion_probs = (
            run_landing_phase(inclusion_probs, sizes) if landing else inclusion_probs
        )
        return cell.set_column(
            cell.column_names.index("chance"), "chance", pa.array(inclusion_probs)
        )

    return candidates.groupBy("source_key", "cell").applyInArrow(
        sample_cell, candidates.schema
    )


def _draw_balanced_sample(
    candidates: DataFrame, max_cells: int, seed: int
) -> DataFrame:
    """Sample each source's cells with inclusion probability ``chance`` and return the selected ``DOC_KEYS``."""
    round_results = []
    while max_cells > 1:
        round_results.append(
            materialize(
                _run_flight_phase(candidates, (seed, len(round_results)), landing=False)
            )
        )
        candidates = (
            round_results[-1]
            .where("chance > 0 AND chance < 1")
            .withColumn("cell", F.expr(f"cell DIV {CELLS_PER_MERGE}"))
        )
        max_cells = math.ceil(max_cells / CELLS_PER_MERGE)
    round_results.append(
        _run_flight_phase(candidates, (seed, len(round_results)), landing=True)
    )
    return union_all(round_results).where("chance = 1").select(*DOC_KEYS)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in the mix. Deterministic for the same documents and seed.

    A document's size is the word count of its full text, or zero for null text. A null ``source`` is treated as
    a separate source, and sources with no words or zero weight are not sampled. Duplicate rows count once, under
    the source that sorts first. Rows with a null id are dropped, other columns are ignored, and empty input
    produces empty output. Each document's expected number of copies equals its source's sampling rate, except for
    the few documents decided in the landing phase.

    Args:
        docs: The corpus, including a ``source`` column.
        weighting: Assigns a non-negative weight to each source.
        budget_share: Total word budget, as a multiple of the corpus word count.
        max_epochs: Cap on each source's target, as a multiple of its word count.
        seed: Random seed for balanced sampling.

    Returns:
        ``DOC_KEYS``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (words sampled).
    """
    source = F.col("source").cast("string")
    # Non-null key that preserves the sort order of sources, with nulls last.
    source_key = F.coalesce(F.concat(F.lit("+"), source), F.lit("-"))
    texts = repartition_if_small(
        select_with_doc_keys(
            docs, *alias_columns(source_key=source_key, text=text_or_empty())
        )
    )
    word_counts = texts.select(
        *DOC_KEYS,
        "source_key",
        F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size"),
    )
    doc_sizes = materialize(
        word_counts.groupBy(*DOC_KEYS).agg(
            *alias_columns(source_key="min(source_key)", size="min(size)")
        )
    )

    sources = doc_sizes.groupBy("source_key").agg(
        *alias_columns(source_size="sum(size)", documents="count(*)")
    )
    sources = sources.withColumn(
        "source", F.expr("IF(source_key = '-', NULL, substring(source_key, 2))")
    )
    sources, metrics = materialize_with_metrics(
        weighting(sources),
        words=F.sum("source_size"),
        documents=F.max("documents"),
        weight=F.min("weight"),
    )
    if min(budget_share, max_epochs, metrics["weight"] or 0) < 0:
        raise ValueError("weights, budget_share and max_epochs must not be negative")
    docs_with_targets = doc_sizes.join(
        _allocate_budget(sources, budget_share * (metrics["words"] or 0), max_epochs),
        "source_key",
    )

    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(float(max_epochs))
    )
    cell = F.pmod(
        F.xxhash64("doc_id", F.lit(seed)),
        F.ceil(F.col("documents") / DOCUMENTS_PER_CELL),
    )
    candidates = docs_with_targets.select(
        *DOC_KEYS,
        "source_key",
        "size",
        *alias_columns(cell=cell, chance=rate - F.floor(rate)),
    )
    candidates = materialize(candidates.where("chance > 0"))
    max_cells = math.ceil((metrics["documents"] or 0) / DOCUMENTS_PER_CELL)
    sampled = _draw_balanced_sample(candidates, max_cells, seed).withColumn(
        "extra", F.lit(1)
    )

    copies = F.floor(rate) + F.zeroifnull("extra")
    plan_cols = alias_columns(copies=copies.cast("int"), taken=copies * F.col("size"))
    return docs_with_targets.join(sampled, DOC_KEYS, "left").select(
        *DOC_KEYS, "source", "size", "source_size", "target", *plan_cols
    )


def mix_sources(docs: DataFrame, weighting: Weighting, **options) -> DataFrame:
    """Replicate each document's row, with all columns, by the number of ``copies`` from ``plan_mix``."""
    return replicate_documents(
        docs, plan_mix(docs, weighting, **options), F.col("copies")
    )
