"""Read finishing tables by their headings, so that columns which have moved still give true values."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import RESULTS
from formbook.datasets.finishing_tables import (
    CELL_FIELDS,
    TABLE_CLASS,
    result_fields,
    filter_runner_rows,
)
from formbook.operators.assignment import match_headings
from formbook.operators.elements import TEXT, Find, record
from formbook.operators.extraction import (
    mask_unopened_meetings,
    select_current_pages,
    explode_typed_rows,
)
from formbook.operators.layouts import summarise_layouts, layout_id, with_layout
from formbook.operators.relational import alias_columns
from formbook.sinks.tables import append_report, write_yearly_table
from formbook.sources.archive import RaceRange, scan_archive
from formbook.workspace import materialize, resolve_output_folder

_HEADER_SELECTOR = Find("table", TABLE_CLASS).first(
    Find("tr").first(Find("th", children=True).every(TEXT))
)
_RESULTS_WITH_HEADERS = replace(
    RESULTS, selection=record(headings=_HEADER_SELECTOR, grid=RESULTS.selection)
)


def map_fields_to_headers(layouts_df: DataFrame) -> DataFrame:
    """Add ``cells`` (each field's cell index), the ``moved_fields`` count and ``header_cost`` to each layout."""
    header_match = match_headings(
        [RESULTS.headers[name] for name in CELL_FIELDS], F.col("headings")
    )
    cell_indices = {
        name: F.coalesce(F.col("matched.places")[default_index], F.lit(default_index))
        for default_index, name in enumerate(CELL_FIELDS)
    }
    moved_count = sum(
        (index != default_index).cast("int")
        for default_index, index in enumerate(cell_indices.values())
    )
    mapping_cols = alias_columns(
        cells=F.struct(*alias_columns(**cell_indices)),
        moved_fields=moved_count,
        header_cost="matched.cost",
    )
    return layouts_df.withColumn("matched", header_match).select(
        *layouts_df.columns, *mapping_cols
    )


def parse_results_by_header(
    captures_df: DataFrame, output: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse captures by column header and return the typed result rows and their layouts."""
    pages_df = select_current_pages(
        captures_df, _RESULTS_WITH_HEADERS, output=output
    ).select("race_id", f"{RESULTS.name}.*")
    pages_df = pages_df.withColumn("layout_id", layout_id("headings"))
    layouts_df = materialize(map_fields_to_headers(summarise_layouts(pages_df)))
    mapping_df = layouts_df.select(
        "layout_id", "pages", "cells", "moved_fields", "header_cost"
    )
    runners = F.transform(
        filter_runner_rows(F.col("grid")),
        lambda row: F.struct(
            *alias_columns(
                **result_fields(
                    {name: F.get(row, F.col("cells")[name]) for name in CELL_FIELDS}
                )
            )
        ),
    )
    parsed_df = with_layout(pages_df, mapping_df).select(
        "race_id", runners.alias(RESULTS.name), "moved_fields", "header_cost"
    )
    results_df = explode_typed_rows(
        mask_unopened_meetings(parsed_df, RESULTS),
        RESULTS,
        "moved_fields",
        "header_cost",
    )
    return (
        results_df.select(
            "race_id",
            "race_date",
            "row_no",
            *RESULTS.fields,
            "moved_fields",
            "header_cost",
        ),
        layouts_df,
    )


def moved_column_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract typed results by column header instead of position, and write a table partitioned by year.

    The fifteen fields are assigned to headers by minimum total matching cost, once per distinct layout. Tables with
    too few headers fall back to positional parsing. ``moved_fields`` counts the fields outside their default cell,
    and a high ``header_cost`` indicates an unreliable match. ``reports/result_layouts`` lists each field's cell index.
    """
    output_dir = resolve_output_folder(spark, output)
    results_df, layouts_df = parse_results_by_header(
        scan_archive(spark, data_dir, RaceRange.of(year), RESULTS.kind), output_dir
    )
    append_report(layouts_df.drop("layout_id"), f"{output_dir}/reports/result_layouts")
    return write_yearly_table(results_df, f"{output_dir}/{RESULTS.name}")
