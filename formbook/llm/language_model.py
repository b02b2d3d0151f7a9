"""Language-model scoring by online logistic context mixing.

As in the text variants of the PAQ compressors, a dictionary first maps each frequent word to a short code and all
other words to an escape symbol. The bits of those codes are scored by predictors with zero, one and two words of
context. An escaped word is modeled as a mixture of three sources: the rare words seen earlier in the same text,
the rare words in the training texts, and its spelling, which the same kind of model scores byte by byte.

Counts and mixers are trained on every training token during the scoring pass, so there is no table to prune or
persist. Each token is excluded from its own contexts when scored (leave-one-out), so that training and held-out
texts get comparable scores.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.llm.context_slices import SLICE_SYMBOLS, compute_sequence_bits
from formbook.llm.corpus import shuffles_released, repartition_if_small, text_or_empty
from formbook.llm.kernels.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    iter_text_slices,
)
from formbook.llm.kernels.context_mixing import SymbolCode
from formbook.llm.token_counts import TokenCounts, count_tokens, split_tokens
from formbook.operators.relational import alias_columns
from formbook.workspace import materialize

# Symbol 0 is the escape. Word ids follow in descending frequency order, and higher ids get longer codes.
WORD_CODE = SymbolCode((*range(1, 13), *range(14, 18)))
WORD_ORDER = 2
BYTE_CODE, BYTE_ORDER = SymbolCode((4,) * 16), 3
# After this many rare-word occurrences, a text's own rare-word counts get the same weight as the corpus.
CORPUS_WEIGHT = 512
# The dictionary's hash table is rebuilt for every chunk of text, so chunks are larger here than elsewhere.
ENCODING_CHUNK_BYTES = 4 << 20
FIXED_POINT_SCALE = 1 << 28
_ENCODED_TEXT_TYPE = "symbols binary, n_tokens long, log_counts double, rare array<struct<token: string, uses: int>>"


def _count_prior_occurrences(tokens: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Count each token's earlier occurrences in the same text. ``lengths`` is the number of tokens per text."""
    keys = (
        lengths_to_parent_indices(lengths) * len(tokens)
        + tokens.dictionary_encode().indices.to_numpy()
    )
    key_counts = np.unique(keys, return_counts=True)[1]
    prior_counts = np.zeros(len(keys), np.int32)
    prior_counts[np.argsort(keys, kind="stable")] = concat_ranges(
        np.zeros_like(key_counts), key_counts
    )
    return prior_counts


def _encode_text(frequent_tokens: Broadcast) -> Column:
    """Encode ``text`` as an ``_ENCODED_TEXT_TYPE`` struct, where ``log_counts`` covers only the frequent tokens."""

    def encode_chunk(texts: pa.Array) -> pa.Array:
        tokens, lengths = split_tokens(texts)
        symbols = (
            pc.index_in(tokens, frequent_tokens.value["token"]).fill_null(-1).to_numpy()
            + 1
        )
        symbols = symbols.astype(WORD_CODE.symbol_type)
        offsets = lengths_to_offsets(lengths)
        rare_tokens = tokens.filter(symbols == 0)
        n_rare = np.add.reduceat(symbols == 0, offsets[:-1])
        rare_structs = pa.StructArray.from_arrays(
            [rare_tokens, _count_prior_occurrences(rare_tokens, n_rare)],
            ["token", "uses"],
        )
        fields = {
            "symbols": to_binary_array(symbols, offsets * symbols.itemsize).cast(
                pa.binary()
            ),
            "n_tokens": lengths.astype(np.int64),
            "log_counts": np.add.reduceat(
                np.log10(np.append(0, frequent_tokens.value["count"]) + 1)[symbols],
                offsets[:-1],
            ),
            "rare": to_list_array(rare_structs, n_rare),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    @F.arrow_udf(_ENCODED_TEXT_TYPE)
    def encode_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                encode_chunk(texts[chunk])
                for chunk in iter_text_slices(texts, ENCODING_CHUNK_BYTES)
            ]
        )

    return encode_udf("text")


def _add_row_id_and_salt(df: DataFrame, salt_source_col: str) -> DataFrame:
    return materialize(
        df.withColumns(
            {
                "number": F.monotonically_increasing_id(),
                "salt": F.xxhash64(salt_source_col),
            }
        )
    )


def _deterministic_sum(value: Column) -> Column:
    """Sum in fixed point so that the result does not depend on row order."""
    return F.sum(F.rint(value * FIXED_POINT_SCALE).cast("long")) / FIXED_POINT_SCALE


def _sum_rare_word_costs(
    encoded_df: DataFrame, token_counts: TokenCounts, slice_symbols: int
) -> DataFrame:
    """Score each rare word's spelling once, then sum the rare-word costs per text, excluding the escape symbols."""
    spelling_cols = alias_columns(symbols="binary(token || ' ')", is_learnt="count > 0")
    words_df = _add_row_id_and_salt(
        token_counts.rare_table().select("*", *spelling_cols), "token"
    )
    spelling_bits_df = compute_sequence_bits(
        words_df, BYTE_CODE, BYTE_ORDER, slice_symbols
    ).hint("shuffle_hash")
    vocabulary_df = materialize(
        words_df.select("number", "token", "count")
        .join(spelling_bits_df, "number")
        .drop("number")
    )

    # As in Witten-Bell smoothing, the spelling model's weight is the number of distinct rare words plus one.
    rare_total, rare_distinct = token_counts.rare()
    total_weight = rare_total + rare_distinct + 1
    new_word_bits = F.col("bits") - math.log2((rare_distinct + 1) / total_weight)
    known_word_mass = (
        F.col("uses") / CORPUS_WEIGHT
        + (F.col("count") - F.col("is_learnt").cast("int")) / total_weight
    )
    bits = F.when(
        known_word_mass > 0, -F.log2(known_word_mass + F.pow(0.5, new_word_bits))
    ).otherwise(new_word_bits)
    agg_cols = alias_columns(
        unknown="count_if(count = 0)",
        rare_log_counts=_deterministic_sum(F.log10(F.col("count") + 1)),
        rare_bits=_deterministic_sum(bits + F.log2(1 + F.col("at") / CORPUS_WEIGHT)),
    )
    occurrences_df = (
        encoded_df.selectExpr("number", "is_learnt", "posexplode(rare) AS (at, word)")
        .select("*", "word.*")
        .drop("word")
    )
    return materialize(
        occurrences_df.join(vocabulary_df.hint("shuffle_hash"), "token")
        .groupBy("number")
        .agg(*agg_cols)
    )


def score_documents(
    docs: DataFrame,
    learn_from: Column | None = None,
    *,
    slice_symbols: int = SLICE_SYMBOLS
) -> DataFrame:
    """Train on the selected rows and score every full text with the context-mixing model and a unigram model.

    Probabilities are computed over tokens, so ASCII case and the type of whitespace add no cost. End-of-text counts
    as one token and one byte, and is the only token in a null or empty text. Every row is scored and can be used
    for training, including duplicates and rows with a null id. With no training data, every bit has probability
    0.5. Extra columns are ignored, and empty input produces empty output.

    Args:
        docs: The documents. To score new texts against a corpus, union them with that corpus.
        learn_from: Predicate that selects the training rows. Defaults to all rows. Null is treated as false.
        slice_symbols: Number of symbols a task scores at a time. It does not affect counts, but each slice has
            its own mixer, so it affects scores very slightly.

    Returns:
        ``doc_id``, ``is_learnt``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total
        training tokens), ``unigram_score`` (the sum of ``log10((count + 1) / (total + distinct + 1))``), and the
        context-mixing model's ``bits``, ``bits_per_byte`` and ``log10_probability``.
    """
    is_training = F.lit(True) if learn_from is None else learn_from.eqNullSafe(True)
    texts_df = repartition_if_small(
        docs.select(
            "doc_id", *alias_columns(is_learnt=is_training, text=text_or_empty())
        )
    )
    with shuffles_released(docs.sparkSession):
        token_counts = count_tokens(texts_df, WORD_CODE.size - 1)
        encoded_df = texts_df.withColumns(
            {
                "n_bytes": F.octet_length("text") + 1,
                "coded": _encode_text(token_counts.frequent),
            }
        )
        encoded_df = _add_row_id_and_salt(
            encoded_df.select("doc_id", "is_learnt", "n_bytes", "coded.*"), "doc_id"
        )
        rare_costs_df = _sum_rare_word_costs(encoded_df, token_counts, slice_symbols)
        word_bits_df = compute_sequence_bits(
            encoded_df, WORD_CODE, WORD_ORDER, slice_symbols
        )

    log_denominator = math.log10(token_counts.total + token_counts.distinct + 1)
    bits = F.col("bits") + F.zeroifnull("rare_bits")
    score_cols = alias_columns(
        n_known="n_tokens - zeroifnull(unknown)",
        train_tokens=F.lit(token_counts.total).cast("long"),
        unigram_score=F.col("log_counts")
        + F.zeroifnull("rare_log_counts")
        - F.col("n_tokens") * log_denominator,
        bits=bits,
        bits_per_byte=bits / F.col("n_bytes"),
        log10_probability=bits * -math.log10(2),
    )
    joined_df = encoded_df.join(word_bits_df.hint("merge"), "number").join(
        rare_costs_df.hint("merge"), "number", "left"
    )
    return joined_df.select("doc_id", "is_learnt", "n_tokens", *score_cols)
