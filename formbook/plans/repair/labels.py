"""Use fuzzy matching to recover fields and cards lost when a label has variant characters or is split in two."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS
from formbook.datasets.cards import (
    FIELD_LABELS,
    RUNNER_CELL,
    card_lines,
    build_card_selector,
    extract_field_values,
    label_to_field,
)
from formbook.functions.arrays import evaluate_once
from formbook.operators.elements import record
from formbook.operators.extraction import (
    mask_unopened_meetings,
    select_current_pages,
    explode_text_rows,
)
from formbook.operators.layouts import summarise_layouts, layout_id, with_layout
from formbook.operators.relational import alias_columns, materialize_with_join_hint
from formbook.operators.similarity import (
    edit_distance_join,
    normalise_column,
    normalise_text,
)
from formbook.sinks.tables import append_report
from formbook.sources.archive import RaceRange, scan_archive
from formbook.workspace import materialize, resolve_output_folder

_CARDS_WITHOUT_RUNS = replace(
    CARDS, selection=build_card_selector(record(**RUNNER_CELL))
)


def fuzzy_match_labels(labels_df: DataFrame, max_edits: int = 0) -> DataFrame:
    """Return the distinct ``label`` rows with a unique closest runner label, adding ``runner_field`` and ``edits``.

    Both labels are normalised first. The edit distance must be at most ``max_edits`` and less than half the length
    of the longer label; otherwise short labels such as 馬番 and 枠番 would match each other.
    """
    known_labels = [
        F.struct(
            *alias_columns(
                runner_field=F.lit(field), known=F.lit(normalise_text(label))
            )
        )
        for field, label in FIELD_LABELS.items()
    ]
    known_labels = labels_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.inline(F.array(*known_labels))
    )
    candidates_df = edit_distance_join(
        labels_df.withColumn("folded", normalise_column("label")),
        known_labels,
        "folded",
        "known",
        max_edits,
    )
    return (
        candidates_df.where("2 * edits < greatest(length(folded), length(known))")
        .groupBy(*labels_df.columns)
        .agg(
            *alias_columns(
                ranked="sort_array(collect_list(struct(edits, runner_field)))"
            )
        )
        .where("NOT ranked[0].edits <=> get(ranked, 1).edits")
        .select(
            *labels_df.columns,
            *alias_columns(
                runner_field="ranked[0].runner_field", edits="ranked[0].edits"
            ),
        )
    )


def _transpose_to_entrants(lines: Column, matched_fields: Column) -> Column:
    """Transpose a card's lines into one struct per entrant, given the fuzzy-matched field for each line."""

    def to_fuzzy_line(line: Column, field: Column) -> Column:
        fallback_field = F.when(line["runner_field"].isNull(), field)
        return F.struct(
            *alias_columns(
                runner_field=fallback_field,
                numbers_runners=field == "horse_no",
                cells=line["cells"],
            )
        )

    def count_runners(candidate_lines: Column) -> Column:
        return F.array_size(
            F.get(F.filter(candidate_lines, lambda line: line["numbers_runners"]), 0)[
                "cells"
            ]
        )

    def build_entrant(exact: Column, fuzzy: Column) -> Column:
        fields = {name: F.coalesce(exact[name], fuzzy[name]) for name in CARDS.fields}
        recovered_count = sum(
            (exact[name].isNull() & fuzzy[name].isNotNull()).cast("int")
            for name in CARDS.fields
        )
        return F.struct(
            *alias_columns(
                **fields,
                recovered_fields=recovered_count,
                size_recovered=count_runners(lines).isNull(),
            )
        )

    def transpose(fuzzy_lines: Column, runner_count: Column) -> Column:
        exact, fuzzy = (
            F.arrays_zip(
                *(
                    extract_field_values(source, runner_count, name).alias(name)
                    for name in CARDS.fields
                )
            )
            for source in (lines, fuzzy_lines)
        )
        return F.reverse(F.zip_with(exact, fuzzy, build_entrant))

    return evaluate_once(
        F.zip_with(lines, matched_fields, to_fuzzy_line),
        lambda fuzzy_lines: evaluate_once(
            F.coalesce(count_runners(lines), count_runners(fuzzy_lines), F.lit(0)),
            partial(transpose, fuzzy_lines),
        ),
    )


def recover_entrants(
    captures_df: DataFrame, max_edits: int = 0, output: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the entrants, with null fields filled from fuzzy-matched lines, and the fuzzy-matched labels.

    Each distinct label is matched once, and the matches are joined back to the pages by layout.
    """
    selected_df = select_current_pages(captures_df, _CARDS_WITHOUT_RUNS, output=output)
    pages_df = selected_df.select(
        "race_id", card_lines(F.col(CARDS.name)).alias("lines")
    )
    pages_df = pages_df.withColumns(
        {"headings": F.col("lines.label"), "layout_id": layout_id("lines.label")}
    )
    layouts_df = materialize(summarise_layouts(pages_df))
    layout_labels_df = layouts_df.selectExpr(
        "layout_id",
        "pages",
        "first_race_id",
        "posexplode(headings) AS (line_at, label)",
    )
    labels_df = layout_labels_df.groupBy("label").agg(
        *alias_columns(lines="sum(pages)", first_race_id="min(first_race_id)")
    )
    matches_df = materialize_with_join_hint(
        fuzzy_match_labels(labels_df, max_edits), F.octet_length("label")
    )
    layout_fields_df = (
        layout_labels_df.join(
            matches_df.select("label", "runner_field"), "label", "left"
        )
        .groupBy("layout_id", "pages")
        .agg(
            *alias_columns(
                resembled="sort_array(collect_list(struct(line_at, runner_field))).runner_field"
            )
        )
    )
    cards_df = with_layout(pages_df, layout_fields_df).select(
        "race_id",
        _transpose_to_entrants(F.col("lines"), F.col("resembled")).alias("cards"),
    )
    return explode_text_rows(
        mask_unopened_meetings(cards_df, CARDS), CARDS
    ), matches_df.where(label_to_field(F.col("label")).isNull())


def card_label_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    max_edits: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Extract card entrants, fuzzy-matching variant labels such as 性・齢 to known runner labels.

    Labels match if their letters and digits, ignoring character width, are within ``max_edits`` edits. Fuzzy-matched
    lines only fill null fields, counted in ``recovered_fields``. A card with no exactly matched horse number line takes
    its runner count from a fuzzy match and sets ``size_recovered``. ``reports/look_alike_labels`` lists all fuzzy matches.
    """
    output_dir = resolve_output_folder(spark, output)
    captures_df = scan_archive(spark, data_dir, RaceRange.of(year), CARDS.kind)
    entrants_df, fuzzy_matches_df = recover_entrants(captures_df, max_edits, output_dir)
    append_report(fuzzy_matches_df, f"{output_dir}/reports/look_alike_labels")
    return entrants_df
