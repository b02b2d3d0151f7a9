"""Word spans: zero-based, half-open ranges ``[start, end)`` of word positions in a text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.arrays import evaluate_once

SPANS_TYPE = "array<struct<start: int, end: int>>"


def span(start: Column, end: Column) -> Column:
    """Build a span struct."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    Starts and ends are sorted independently. A merged span ends wherever start n + 1 is greater than end n.
    """

    def merge(sorted_spans: Column) -> Column:
        def has_gap_before(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_spans, i)["start"] > F.get(sorted_spans, i - 1)["end"],
                F.lit(True),
            )

        first_spans = F.filter(sorted_spans, lambda _, i: has_gap_before(i))
        last_spans = F.filter(sorted_spans, lambda _, i: has_gap_before(i + 1))
        return F.zip_with(first_spans["start"], last_spans["end"], span)

    return evaluate_once(
        F.zip_with(F.sort_array(spans["start"]), F.sort_array(spans["end"]), span),
        merge,
    )


def count_covered_words(merged_spans: Column) -> Column:
    """Count the words covered by non-overlapping spans."""
    return F.aggregate(
        merged_spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def remove_spans(text: Column, merged_spans: Column, separators: str) -> Column:
    """Remove the words in sorted, non-overlapping spans from a text, along with their trailing separators.

    ``separators`` is the body of a regex character class that matches all non-word characters.
    """

    def remaining_words(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), merged_spans["end"])
        ends = F.concat(merged_spans["start"], F.array(F.size(words)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    tokens = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.size(merged_spans) > 0,
        F.concat(prefix, F.array_join(evaluate_once(tokens, remaining_words), "")),
    ).otherwise(text)
