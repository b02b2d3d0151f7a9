"""Consistency checks across the archived pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS, NAMED_RESULTS, RESULTS
from formbook.datasets.cards import PAST_RUN_CLASS, card_lines, build_card_selector
from formbook.datasets.finishing_tables import TABLE_CLASS
from formbook.functions.elements import find_class_with_prefix
from formbook.functions.numbers import parse_integer
from formbook.operators.captures import get_current_pages, filter_race_captures
from formbook.operators.elements import ANY_TAG, TAG, TEXT, Find, select_elements
from formbook.operators.extraction import extract
from formbook.operators.page_failures import materialize_parsed_pages
from formbook.operators.relational import alias_columns
from formbook.sources.tables import read_table
from formbook.workspace import materialize


def extract_page_layouts(pages: DataFrame) -> DataFrame:
    """Build each page's ``layout`` signature from its column headers or, for a card, its line labels."""
    is_card = F.col("kind") == CARDS.kind
    header_selector = Find(ANY_TAG, TABLE_CLASS).first(
        Find("tr").first(Find("th", children=True).every(TEXT))
    )
    elements = select_elements(
        pages.select("kind", "race_id", "html"),
        {"headers": header_selector, "card": build_card_selector(TAG)},
        only_where={"headers": ~is_card, "card": is_card},
    )
    elements = materialize_parsed_pages(elements)
    current_race_lines = F.filter(
        card_lines(F.col("card")),
        lambda line: find_class_with_prefix(line["classes"], PAST_RUN_CLASS).isNull(),
    )
    headings = F.coalesce(current_race_lines["label"], "headers")
    return elements.select(
        "kind", "race_id", F.concat_ws("|", headings).alias("layout")
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect layouts that differ from the most common one for their page kind, as positional parsing silently misreads them."""
    pages = extract_page_layouts(
        get_current_pages(
            filter_race_captures(read_table(spark, data_dir, "race_pages"))
        )
    )
    layout_aggs = alias_columns(
        page_count="count(*)", first_race_id="min(race_id)", last_race_id="max(race_id)"
    )
    layouts = materialize(pages.groupBy("kind", "layout").agg(*layout_aggs))
    kind_stats = layouts.groupBy("kind").agg(
        *alias_columns(
            pages="sum(page_count)", usual="min_by(layout, struct(-page_count, layout))"
        )
    )
    return layouts.join(kind_stats, "kind").selectExpr(
        *layouts.columns, "page_count / pages AS share", "layout = usual AS is_usual"
    )


def _comparison_struct(row: Column) -> Column:
    return F.struct(
        *alias_columns(
            horse_no=row["horse_no"], finish=row["finish"], race_time=row["race_time"]
        )
    )


def named_vs_id_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each race's two finishing tables on horse number, finish and time."""
    pages = extract(read_table(spark, data_dir, "race_pages"), NAMED_RESULTS, RESULTS)
    comparison_rows = F.coalesce(
        F.transform(NAMED_RESULTS.name, _comparison_struct),
        F.transform(RESULTS.name, _comparison_struct),
    )
    verdict = (
        F.when(F.col("result_count") == 0, "named_only")
        .when(F.col("named_count") == 0, "results_only")
        .when(F.col("matched") == F.greatest("named_count", "result_count"), "agree")
        .otherwise("differ")
    )
    return (
        pages.select(
            "race_id",
            (F.col("kind") == NAMED_RESULTS.kind).alias("is_named"),
            F.inline(comparison_rows),
        )
        .groupBy("race_id", parse_integer("horse_no"), "finish", "race_time")
        .agg(
            *alias_columns(
                in_named="count_if(is_named)", in_results="count_if(NOT is_named)"
            )
        )
        .groupBy("race_id")
        .agg(
            *alias_columns(
                named_count="int(sum(in_named))",
                result_count="int(sum(in_results))",
                matched="int(sum(least(in_named, in_results)))",
            )
        )
        .withColumn("verdict", verdict)
    )
