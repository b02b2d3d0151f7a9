"""Bootstrap confidence intervals for group means, resampled from a histogram instead of individual rows."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from formbook.operators.relational import alias_columns
from formbook.session import register_pickle_by_value
from formbook.workspace import materialize

register_pickle_by_value(__name__)


def _sample_multinomial(
    trials: np.ndarray, weights: Iterable[int], rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield multinomial counts for all resamples, one category at a time, with probabilities proportional to ``weights``."""
    weights = list(weights)
    remaining_weight = sum(weights)
    for weight in weights:
        counts = rng.binomial(trials, weight / remaining_weight)
        trials = trials - counts
        remaining_weight = remaining_weight - weight
        yield counts


def bootstrap_means(
    df: DataFrame,
    key_col: str,
    value_col: str,
    *,
    level: float = 0.95,
    resamples: int = 2000,
    shards: int = 8,
) -> DataFrame:
    """Return each key's ``size`` and ``mean``, with percentile confidence bounds ``low`` and ``high``.

    Each resample is a multinomial draw over a group's distinct values, so its cost is independent of
    the row count. The values are hash-partitioned across ``shards`` tasks. A group's tasks use a shared
    seed to compute the same allocation of draws to shards, and each then samples its own allocation.
    This is equivalent to the standard bootstrap and is deterministic for a given input.
    """

    def resample_shard(histogram: pd.DataFrame) -> pd.DataFrame:
        first_row = histogram.iloc[0]
        sample_sizes = np.full(resamples, first_row["size"])
        draws_by_shard = list(
            _sample_multinomial(
                sample_sizes,
                first_row["shard_sizes"],
                np.random.default_rng(first_row["seed"]),
            )
        )
        shard_draws = draws_by_shard[
            list(first_row["shards"]).index(first_row["shard"])
        ]
        sorted_pdf = histogram.sort_values(value_col)
        value_counts = _sample_multinomial(
            shard_draws,
            sorted_pdf["copies"],
            np.random.default_rng([first_row["seed"], first_row["shard"] + 1]),
        )
        totals = sum(
            counts * float(value)
            for counts, value in zip(value_counts, sorted_pdf[value_col])
        )
        return pd.DataFrame(
            {
                key_col: first_row[key_col],
                "resample": np.arange(resamples),
                "total": totals,
            }
        )

    histogram = materialize(
        df.groupBy(key_col, value_col).agg(
            *alias_columns(
                copies="count(*)", shard=f"pmod(xxhash64({value_col}), {shards})"
            )
        )
    )
    group_stats = (
        histogram.groupBy(key_col, "shard")
        .agg(
            *alias_columns(
                size="sum(copies)", total=f"sum(copies * double({value_col}))"
            )
        )
        .groupBy(key_col)
        .agg(
            *alias_columns(
                size="sum(size)",
                mean="sum(total) / sum(size)",
                shards="sort_array(collect_list(shard))",
                shard_sizes="sort_array(collect_list(struct(shard, size))).size",
                seed=f"shiftrightunsigned(xxhash64({key_col}), 1)",
            )
        )
    )
    tail_prob = (1 - level) / 2
    totals = (
        histogram.join(group_stats, key_col)
        .groupBy(key_col, "shard")
        .applyInPandas(
            resample_shard,
            f"{key_col} {dict(df.dtypes)[key_col]}, resample long, total double",
        )
        .groupBy(key_col, "resample")
        .agg(*alias_columns(total="sum(total)"))
        .groupBy(key_col)
        .agg(
            *alias_columns(
                low=f"percentile_disc({tail_prob}) WITHIN GROUP (ORDER BY total)",
                high=f"percentile_disc({1 - tail_prob}) WITHIN GROUP (ORDER BY total)",
            )
        )
    )
    return group_stats.join(totals, key_col).selectExpr(
        key_col, "size", "mean", "low / size AS low", "high / size AS high"
    )
