"""Upsert new results into a stored table, replacing whole races.

A merge rewrites only the monthly partitions of the incoming races and commits atomically, so an
interrupted merge leaves the table unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import RESULTS
from formbook.functions.keys import race_month
from formbook.operators.extraction import extract, explode_typed_rows
from formbook.operators.relational import alias_columns, coerce_numeric, split_by_range
from formbook.operators.saved_rows import get_current_rows, get_invalid_key_rows
from formbook.operators.windows import with_row_number
from formbook.sinks.monthly import MonthlyTables
from formbook.sinks.tables import append_report
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder


def open_results_table(spark: SparkSession, folder: str) -> MonthlyTables:
    """Open the results table, which keeps the rows with the highest ``load_id`` for each race."""
    return MonthlyTables(
        spark,
        f"{folder}/loaded",
        [RESULTS.name],
        ["race_id"],
        race_month(),
        version=["load_id"],
    )


def _merge_batches(
    saved_rows: DataFrame, batches: Sequence[DataFrame], folder: str
) -> DataFrame:
    """Merge batches of complete loads. The merge is idempotent and independent of batch order."""
    append_report(get_invalid_key_rows(saved_rows), f"{folder}/quarantine")
    table = open_results_table(saved_rows.sparkSession, folder)
    columns = ["row_id", "load_id", *RESULTS.headers]
    for batch in batches:
        typed_rows = coerce_numeric(
            get_current_rows(batch).select(*columns), RESULTS.numeric
        )
        table.merge(table.next_batch_id(), materialize(typed_rows))
    return table.read().select(*columns)


def results_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the saved result loads into the typed output table; a reload replaces all rows of a race.

    Late-arriving older loads have no effect. Rows without a valid race key are written to ``quarantine``.
    """
    saved_rows = read_table(spark, data_dir, "result_rows")
    return _merge_batches(
        saved_rows, [saved_rows], resolve_output_folder(spark, output)
    )


def results_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge the saved result loads in batches, simulating out-of-order and duplicate delivery.

    The newest third arrives before the middle third, and the oldest third is replayed at the end.
    The final table matches that of a single :func:`results_merge`.
    """
    saved_rows = read_table(spark, data_dir, "result_rows")
    oldest, middle, newest = split_by_range(saved_rows, F.col("load_id"), 3)
    return _merge_batches(
        saved_rows,
        [oldest, newest, middle, oldest],
        resolve_output_folder(spark, output),
    )


def _count_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    existing_races, incoming_races = (
        df.where("row_no = 1").select("race_id", F.lit(True).alias(flag_col))
        for flag_col, df in {"stored": existing, "incoming": incoming}.items()
    )
    return existing_races.join(incoming_races, "race_id", "full").agg(
        *alias_columns(
            inserted="count_if(stored IS NULL)",
            replaced="count_if(stored AND incoming)",
            untouched="count_if(incoming IS NULL)",
        )
    )


def results_refresh_from_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert newly extracted result pages into the history table; a page replaces all rows of its race.

    The first run for an output folder seeds the history with the saved rows. Each run appends its
    counts of inserted, replaced and untouched races to ``reports/refreshed_races``.
    """
    folder = resolve_output_folder(spark, output)
    columns = ["race_id", "race_date", "row_no", "origin", *RESULTS.fields]
    history = MonthlyTables(
        spark, f"{folder}/history", [RESULTS.name], ["race_id"], race_month()
    )
    if not history.has_batch(0):
        saved_rows = coerce_numeric(
            get_current_rows(read_table(spark, data_dir, "result_rows")),
            RESULTS.numeric,
        )
        numbered_rows = with_row_number(saved_rows, ["race_id"], ["row_id"], "row_no")
        history.merge(
            0, numbered_rows.withColumn("origin", F.lit("saved")).select(*columns)
        )

    extracted = explode_typed_rows(
        extract(read_table(spark, data_dir, "race_pages"), RESULTS, output=folder),
        RESULTS,
    )
    incoming = extracted.withColumn("origin", F.lit("page")).select(*columns)
    existing = history.read()
    history.merge(history.next_batch_id(), incoming)
    append_report(
        _count_changes(existing, incoming), f"{folder}/reports/refreshed_races"
    )
    return history.read()
