"""Extract dataset rows from captures.

Rows stay nested in a per-page array for as long as possible. The meeting rule, row counts and
versioning all operate on pages, which are far fewer than rows.

Parsing steps eagerly materialize their results to a work table and report unparseable pages to ``output``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.datasets import DATASETS, Dataset
from formbook.functions import map_lookup
from formbook.functions.keys import (
    VENUE_CODES,
    meeting_id,
    race_date,
    extract_venue_code,
)
from formbook.operators.captures import get_current_pages, filter_race_captures
from formbook.operators.elements import select_elements
from formbook.operators.meetings import meeting_is_open
from formbook.operators.page_failures import materialize_parsed_pages
from formbook.operators.relational import alias_columns, coerce_numeric

PAGE_COLUMNS = ("kind", "race_id", "capture_id", "fetched_at")


def page_kind(dataset_col: str = "dataset") -> Column:
    """Look up the source page kind for the dataset name in ``dataset_col``."""
    return map_lookup(
        {dataset.name: dataset.kind for dataset in DATASETS.values()}, dataset_col
    )


def row_count(dataset: Dataset) -> Column:
    """Count the rows that a parsed page contributes to a dataset."""
    return F.expr(f"coalesce(array_size({dataset.name}), 0)")


def _select_dataset_elements(
    pages: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    return select_elements(
        pages.select(*PAGE_COLUMNS, "html"),
        {dataset.name: dataset.selection for dataset in datasets},
        only_where={
            dataset.name: F.col("kind") == dataset.kind for dataset in datasets
        },
    )


def _get_current_dataset_pages(
    captures: DataFrame, datasets: Sequence[Dataset]
) -> DataFrame:
    return get_current_pages(
        filter_race_captures(captures, *sorted({dataset.kind for dataset in datasets}))
    )


def _parse(pages: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    return _select_dataset_elements(pages, datasets).withColumns(
        {dataset.name: dataset.rows for dataset in datasets}
    )


def parse_pages(
    pages: DataFrame, *datasets: Dataset, output: str | None = None
) -> DataFrame:
    """Parse labelled pages once, producing an array column of text rows named after each dataset.

    The column is null if the page is of another kind, is missing the table or cannot be parsed.
    """
    return materialize_parsed_pages(_parse(pages, datasets), output)


def parse_current_pages(
    captures: DataFrame, *datasets: Dataset, output: str | None = None
) -> DataFrame:
    """Parse the current page of every race URL that the datasets are sourced from."""
    return parse_pages(
        _get_current_dataset_pages(captures, datasets), *datasets, output=output
    )


def select_current_pages(
    captures: DataFrame, *datasets: Dataset, output: str | None = None
) -> DataFrame:
    """Like :func:`parse_current_pages`, but return each dataset's raw selection without converting it to rows."""
    return materialize_parsed_pages(
        _select_dataset_elements(
            _get_current_dataset_pages(captures, datasets), datasets
        ),
        output,
    )


def mask_unopened_meetings(parsed_df: DataFrame, *datasets: Dataset) -> DataFrame:
    """Apply the meeting rule to each dataset independently, nulling its rows for meetings that are not open."""
    return parsed_df.withColumns(
        {
            dataset.name: F.when(
                meeting_is_open(row_count(dataset) > 0), F.col(dataset.name)
            )
            for dataset in datasets
        }
    )


def extract_pages(
    pages: DataFrame, *datasets: Dataset, output: str | None = None
) -> DataFrame:
    """Parse pages and apply the meeting rule to each dataset. All input pages must be current."""
    return materialize_parsed_pages(
        mask_unopened_meetings(_parse(pages, datasets), *datasets), output
    )


def extract(
    captures: DataFrame, *datasets: Dataset, output: str | None = None
) -> DataFrame:
    """Return one row per current page, with an array of extracted rows for each dataset."""
    return extract_pages(
        _get_current_dataset_pages(captures, datasets), *datasets, output=output
    )


def explode_text_rows(
    parsed_df: DataFrame, dataset: Dataset, *extra_cols: str
) -> DataFrame:
    """Explode a dataset's rows, prepending ``race_id``, ``race_date``, ``row_no`` and ``extra_cols``."""
    pages = parsed_df.withColumn("race_date", race_date())
    rows = pages.selectExpr(
        "race_id", "race_date", *extra_cols, f"posexplode({dataset.name}) AS (at, row)"
    )
    return rows.selectExpr(
        "race_id", "race_date", "at + 1 AS row_no", *extra_cols, "row.*"
    )


def explode_typed_rows(
    parsed_df: DataFrame, dataset: Dataset, *extra_cols: str
) -> DataFrame:
    """Explode rows with :func:`explode_text_rows` and convert the dataset's numeric columns to numbers."""
    return coerce_numeric(
        explode_text_rows(parsed_df, dataset, *extra_cols), dataset.numeric
    )


def count_rows_per_page(parsed_df: DataFrame, *datasets: Dataset) -> DataFrame:
    """Return a row count for each page and ``dataset`` of its kind. ``page_rows`` is null if the table is missing."""
    size_cols = alias_columns(
        **{dataset.name: F.array_size(dataset.name) for dataset in datasets}
    )
    counts = parsed_df.unpivot(
        ["kind", "race_id", "page_error"], size_cols, "dataset", "page_rows"
    )
    return counts.where(F.col("kind") == page_kind()).drop("kind")


def summarise_row_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Group exploded rows by ``keys`` and count the meetings, races and rows in each group."""
    aggregations = alias_columns(
        meetings=F.count_distinct(meeting_id()),
        races="count_if(row_no = 1)",
        row_count="count(*)",
    )
    return rows.groupBy(*keys).agg(*aggregations)


def source_order(venues: Sequence[str] = VENUE_CODES) -> list[Column]:
    """Return sort keys matching fetch and parse order: date, position in ``venues``, race and row number."""
    venue_position = F.array_position(
        F.lit(list(venues)).cast("array<string>"), extract_venue_code()
    )
    return [
        F.substring("race_id", 1, 8),
        venue_position,
        F.col("race_id"),
        F.col("row_no"),
    ]
