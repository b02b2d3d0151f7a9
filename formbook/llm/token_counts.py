"""Exact token counts of a corpus.

Texts are split on ASCII whitespace, lowercased (A-Z only) and terminated with one end-of-text token.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.llm.kernels.arrays import CHUNK_BYTES, iter_text_slices
from formbook.workspace import materialize_with_metrics

# Together with the limit on the number of frequent tokens, this bounds the size of their broadcast.
MAX_FREQUENT_TOKEN_BYTES = 64


@dataclass(frozen=True)
class TokenCounts:
    """All token counts in ``table``, plus a broadcast of the ``frequent`` tokens sorted by descending count."""

    table: DataFrame
    frequent: Broadcast
    total: int
    distinct: int

    def rare(self) -> tuple[int, int]:
        """Return the ``total`` and ``distinct`` counts, excluding frequent tokens."""
        counts = self.frequent.value["count"].to_numpy()
        return self.total - int(counts.sum()), self.distinct - len(counts)

    def rare_table(self) -> DataFrame:
        """Return the rows of ``table``, excluding frequent tokens."""
        min_count = pc.min(self.frequent.value["count"]).as_py() or self.total + 1
        return self.table.where(
            (F.col("count") < min_count)
            | (F.octet_length("token") > MAX_FREQUENT_TOKEN_BYTES)
        )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize non-null texts into a flat token array and per-text lengths. The end token is the empty string."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    token_lists = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return token_lists.flatten(), token_lists.value_lengths().to_numpy()


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_slices(batch["text"], 4 * CHUNK_BYTES):
            tokens, lengths = split_tokens(batch["text"][chunk])
            tokens = tokens.dictionary_encode()
            is_training = np.repeat(np.asarray(batch["is_learnt"][chunk]), lengths)
            counts = np.bincount(
                tokens.indices.to_numpy()[is_training], minlength=len(tokens.dictionary)
            )
            yield pa.record_batch({"token": tokens.dictionary, "count": counts})


def _collect_frequent_tokens(counts_df: DataFrame, limit: int) -> pa.Table:
    """Collect the tokens that meet the lowest count threshold yielding at most ``limit``, excluding singletons."""
    eligible = counts_df.where(
        (F.col("count") > 1) & (F.octet_length("token") <= MAX_FREQUENT_TOKEN_BYTES)
    )
    tokens_per_count = eligible.groupBy("count").agg(F.count("*").alias("tokens"))
    histogram = tokens_per_count.orderBy(F.desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["tokens"].to_numpy()) <= limit
    ]
    frequent = eligible.where(
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    return (
        frequent.toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
        .combine_chunks()
    )


def count_tokens(texts: DataFrame, max_frequent: int) -> TokenCounts:
    """Count the tokens of non-null ``text`` values where ``is_learnt`` is true. Tokens seen only elsewhere get zero."""
    partial_counts = texts.select("text", "is_learnt").mapInArrow(
        _count_partition_tokens, "token string, count long"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    table, metrics = materialize_with_metrics(
        counts, total=F.sum("count"), distinct=F.count_if(F.col("count") > 0)
    )
    frequent = texts.sparkSession.sparkContext.broadcast(
        _collect_frequent_tokens(table, max_frequent)
    )
    return TokenCounts(table, frequent, metrics["total"] or 0, metrics["distinct"])
