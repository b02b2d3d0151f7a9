"""Consolidate race results from all source formats."""

from pyspark.sql import DataFrame, SparkSession

from formbook.datasets import RESULTS
from formbook.functions.keys import race_date
from formbook.operators.extraction import extract, explode_typed_rows
from formbook.operators.relational import coerce_numeric, union_all
from formbook.operators.saved_rows import get_current_rows
from formbook.operators.windows import with_row_number
from formbook.plans.exports.recovery import filter_to_preferred_file
from formbook.plans.extraction.raw_pages import extract_from_raw_captures
from formbook.sources.csv_bodies import read_records
from formbook.sources.tables import read_table
from formbook.workspace import materialize


def _cast_and_number_rows(df: DataFrame, order_col: str) -> DataFrame:
    typed_df = coerce_numeric(df, RESULTS.numeric).withColumn("race_date", race_date())
    return with_row_number(typed_df, ["race_id"], [order_col], "row_no")


def results_from_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the typed results from pages, raw captures, saved rows and CSV files under one schema.

    Most meetings exist in only one of the four sources. A race found in several appears once per ``source``.
    """
    records = materialize(
        read_records(read_table(spark, data_dir, "export_files"), RESULTS)
    ).where("flaw IS NULL")
    sources = {
        "race_pages": explode_typed_rows(
            extract(read_table(spark, data_dir, "race_pages"), RESULTS), RESULTS
        ),
        "raw_captures": extract_from_raw_captures(
            read_table(spark, data_dir, "raw_captures"), RESULTS
        ),
        "result_rows": _cast_and_number_rows(
            get_current_rows(read_table(spark, data_dir, "result_rows")), "row_id"
        ),
        "export_files": _cast_and_number_rows(
            filter_to_preferred_file(records, *RESULTS.fields), "record_no"
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{source}' AS source", "race_id", "race_date", "row_no", *RESULTS.fields
        )
        for source, df in sources.items()
    )
