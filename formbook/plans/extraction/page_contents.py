"""Extract page content beyond the four datasets: arbitrary elements, table cells and profile links."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formbook.functions.keys import race_date, get_site_url
from formbook.functions.text import blank_to_null, extract_full_match, tokens
from formbook.operators.captures import (
    get_current_pages,
    label_captures,
    filter_race_captures,
)
from formbook.operators.elements import (
    HREF,
    TEXT_NODES,
    TAG,
    TEXT,
    COMPACT_TEXT,
    Find,
    ElementExtractor,
    record,
    select_elements,
)
from formbook.operators.page_failures import materialize_parsed_pages
from formbook.operators.relational import alias_columns
from formbook.sources.tables import read_table

ELEMENT = record(text=TEXT, tight_text=COMPACT_TEXT, nodes=TEXT_NODES, href=HREF)
ARTICLE_SELECTIONS = {
    "title": Find("title").first(ELEMENT),
    "heading": Find("h1").first(ELEMENT),
    "nav_links": Find("nav").first(Find("a").every(ELEMENT)),
    "ads": Find("div", "ad").every(ELEMENT),
    "top_paragraphs": Find("article").first(Find("p", children=True).every(ELEMENT)),
}


def explode_matches(
    pages: DataFrame,
    selections: Mapping[str, ElementExtractor],
    output: str | None = None,
) -> DataFrame:
    """Parse ``html`` into one row per selection and match. Each selection must return an ``ELEMENT`` or an array of them."""
    keys = pages.drop("html").columns
    parsed_pages = materialize_parsed_pages(select_elements(pages, selections), output)
    match_arrays = [
        (
            F.col(name)
            if isinstance(parsed_pages.schema[name].dataType, ArrayType)
            else F.array(name).alias(name)
        )
        for name in selections
    ]
    return (
        parsed_pages.unpivot(keys, match_arrays, "selection", "matches")
        .selectExpr(*keys, "selection", "posexplode(matches) AS (at, element)")
        .where("element IS NOT NULL")
        .select(
            *keys,
            "selection",
            *alias_columns(
                match_no="at + 1",
                element_text="element.text",
                tight_text="element.tight_text",
                token_count=F.size(tokens("element.nodes")),
                href="element.href",
            ),
        )
    )


def selected_elements(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, ElementExtractor] = ARTICLE_SELECTIONS,
    *,
    output: str | None = None,
) -> DataFrame:
    """Extract elements from arbitrary web pages by tag, class and nesting, in document order."""
    return explode_matches(
        read_table(spark, data_dir, "pages").select("page_id", "html"),
        selections,
        output,
    )


def html_table_cells(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flatten every table of every current page to one row per cell, so new fields can be derived without reparsing.

    Nested tables are treated as separate tables, and each row belongs to its nearest enclosing table.
    """
    cell_extractor = record(tag=TAG, text=TEXT, href=Find("a").first(HREF))
    rows_extractor = Find("tr", not_within="table").every(
        Find(("td", "th"), children=True).every(cell_extractor)
    )
    pages = get_current_pages(label_captures(read_table(spark, data_dir, "race_pages")))
    return (
        materialize_parsed_pages(
            select_elements(
                pages.select("url", "html"),
                {"tables": Find("table").every(rows_extractor)},
            ),
            output,
        )
        .selectExpr("url", "posexplode(tables) AS (table_at, rows)")
        .selectExpr("url", "table_at", "posexplode(rows) AS (row_at, cells)")
        .selectExpr("url", "table_at", "row_at", "posexplode(cells) AS (cell_at, cell)")
        .select(
            "url",
            *alias_columns(
                table_no="table_at + 1",
                row_no="row_at + 1",
                cell_no="cell_at + 1",
                is_header="cell.tag = 'th'",
                cell_text="cell.text",
                first_href="cell.href",
            ),
        )
    )


def entity_links(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """List every horse, jockey and trainer linked from race pages, with its most frequent name and date range."""
    pages = get_current_pages(
        filter_race_captures(read_table(spark, data_dir, "race_pages"))
    )
    profile_url_pattern = (
        rf"(?s)(?:\Q{get_site_url()}\E)?/db/(horse|jockey|trainer)/(\d+)/?(?:[?#].*)?"
    )
    links_extractor = Find("a").every(record(text=TEXT, href=HREF))
    links = (
        materialize_parsed_pages(
            select_elements(
                pages.select("race_id", "html"), {"links": links_extractor}
            ),
            output,
        )
        .selectExpr("race_id", "inline(links)")
        .select(
            "race_id",
            *alias_columns(
                entity=extract_full_match("href", profile_url_pattern, 1),
                entity_id=extract_full_match("href", profile_url_pattern, 2),
                name=blank_to_null("text"),
            ),
        )
        .where("entity IS NOT NULL")
    )
    entity_keys = ["entity", "entity_id"]
    # Grouping sets count by name and by race in one aggregation, so the parsing step appears only once in the plan.
    grouped_links = links.groupingSets(
        [[*entity_keys, "name"], [*entity_keys, "race_id"]],
        *entity_keys,
        "name",
        "race_id",
    )
    return (
        grouped_links.agg(*alias_columns(seen="count(*)"))
        .groupBy(*entity_keys)
        .agg(
            *alias_columns(
                entity_name="min_by(name, struct(-seen, name)) FILTER (WHERE name IS NOT NULL)",
                links="sum(seen) FILTER (WHERE race_id IS NOT NULL)",
                races="count(race_id)",
                first_date=race_date(F.min("race_id")),
                last_date=race_date(F.max("race_id")),
            )
        )
    )
