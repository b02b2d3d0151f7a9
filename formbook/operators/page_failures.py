"""Central reporting of page parse failures, used by every job that parses pages."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.sinks.tables import append_report
from formbook.workspace import materialize_with_metrics, resolve_output_folder

log = logging.getLogger(__name__)

PAGE_ID_COLUMNS = ("kind", "race_id", "capture_id", "url", "page_id")
MAX_LOGGED_FAILURES = 5


def materialize_parsed_pages(
    parsed_df: DataFrame, output: str | None = None
) -> DataFrame:
    """Materialize parsed pages in a work table and report those with a ``page_error``.

    All failures are appended to ``reports/unreadable_pages`` in the job's output, and a few are logged.
    """
    materialized_df, metrics = materialize_with_metrics(
        parsed_df, failures=F.count("page_error")
    )
    if metrics["failures"]:
        id_columns = [
            name for name in PAGE_ID_COLUMNS if name in materialized_df.columns
        ]
        failed_df = materialized_df.where("page_error IS NOT NULL").select(
            *id_columns, "page_error"
        )
        path = f"{resolve_output_folder(parsed_df.sparkSession, output)}/reports/unreadable_pages"
        append_report(failed_df, path)
        examples = failed_df.take(MAX_LOGGED_FAILURES)
        log.warning(
            "%d pages could not be read and are listed in %s: %s",
            metrics["failures"],
            path,
            examples,
        )
    return materialized_df
