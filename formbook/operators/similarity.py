"""Fuzzy matching for short strings."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions import ColumnOrName
from formbook.session import register_pickle_by_value

register_pickle_by_value(__name__)


def normalise_text(text: str) -> str:
    """Apply NFKC normalisation to unify half-width, full-width and other variants, and keep only letters and digits."""
    return "".join(
        char
        for char in unicodedata.normalize("NFKC", text)
        if char.isalpha() or char.isdecimal()
    )


def _normalise_batch(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and normalise_text(text) for text in texts.to_pylist()], pa.string()
    )


def normalise_column(text: ColumnOrName) -> Column:
    """Apply :func:`normalise_text` as a UDF, since Spark has no Unicode normalisation. Use it on distinct values."""
    return F.arrow_udf(_normalise_batch, "string")(text)


def _candidate_segments(
    text_col: str, lengths: str, shifts: str, max_edits: int
) -> Column:
    """Explode a string into join keys, one per candidate segment of an evenly split string of each of ``lengths``."""
    start, end = (
        f"int(({index}) * whole DIV {max_edits + 1})"
        for index in ("piece", "piece + 1")
    )
    key = f"struct(whole, piece, substr({text_col}, greatest({start} + shift, 0) + 1, {end} - {start}) AS letters)"
    keys_for_length = f"flatten(transform(sequence(0, {max_edits}), piece -> transform({shifts}, shift -> {key})))"
    return F.expr(
        f"explode(array_distinct(flatten(transform({lengths}, whole -> {keys_for_length}))))"
    )


def edit_distance_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str, max_edits: int
) -> DataFrame:
    """Return the distinct row pairs within Levenshtein distance ``max_edits``, with the distance in ``edits``.

    An edit inserts, deletes or replaces a code point. The tables must not share column names. Each right string is
    split into ``max_edits + 1`` segments, so any match contains one segment unchanged near its original position
    (Li et al., 2011). An equi-join on segments selects the candidate pairs, and only those are compared.
    """
    left_length = f"length({left_col})"
    lengths = f"sequence(greatest({left_length} - {max_edits}, 0), {left_length} + {max_edits})"
    probes = left.withColumn(
        "_piece",
        _candidate_segments(
            left_col, lengths, f"sequence(-{max_edits}, {max_edits})", max_edits
        ),
    )
    segments = right.withColumn(
        "_piece",
        _candidate_segments(
            right_col, f"array(length({right_col}))", "array(0)", max_edits
        ),
    )
    candidates = probes.join(segments, "_piece").withColumn(
        "edits", F.levenshtein(left_col, right_col)
    )
    return candidates.where(F.col("edits") <= max_edits).drop("_piece").distinct()
