"""Weekly change data capture (CDC) feed for the published datasets.

No weekly snapshots are built. Only the latest capture per URL and week is parsed, and its rows are reduced
to a hash. A race can change only in a week that has such a capture, or in which its meeting opens or closes,
so a window over those few events detects every change.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.datasets import DATASETS, Dataset
from formbook.functions.keys import meeting_id, race_no
from formbook.functions.numbers import parse_number
from formbook.functions.times import utc_week_start
from formbook.operators.captures import (
    fetch_captures,
    get_latest_accepted_ids,
    filter_race_captures,
)
from formbook.operators.extraction import page_kind, parse_pages, row_count
from formbook.operators.meetings import expand_to_races
from formbook.operators.relational import alias_columns, union_all
from formbook.session import run_concurrently
from formbook.sinks.tables import write_table
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder

CHANGE_KEY = ["week_start", "dataset", "race_id"]


def _normalised_rows(dataset: Dataset) -> Column:
    """Parse the numeric fields of a page's rows so ``3`` and ``3.0`` compare equal. Adding 0 turns -0.0 into 0.0."""

    def parse_numeric_fields(row: Column) -> Column:
        parsed_fields = (
            (name, parse_number(row[name], data_type) + 0)
            for name, data_type in dataset.numeric.items()
        )
        return reduce(lambda acc, field: acc.withField(*field), parsed_fields, row)

    return F.transform(dataset.name, parse_numeric_fields)


def _build_page_versions(pages: DataFrame) -> DataFrame:
    def build_version_struct(dataset: Dataset) -> Column:
        digest = F.when(
            row_count(dataset) > 0, F.sha2(F.to_json(_normalised_rows(dataset)), 256)
        )
        return F.struct(
            "capture_id", *alias_columns(n_rows=row_count(dataset), digest=digest)
        ).alias(dataset.name)

    version_cols = [build_version_struct(dataset) for dataset in DATASETS.values()]
    versions = pages.unpivot(
        ["week_start", "kind", "race_id"], version_cols, "dataset", "page"
    )
    return materialize(versions.where(F.col("kind") == page_kind()).drop("kind"))


def _detect_changes(versions: DataFrame) -> DataFrame:
    """Compare each race's consecutive states. A race has at most one row per week, which bounds the window size."""
    race_window = Window.partitionBy("dataset", "race_id").orderBy("week_start")
    first_races = versions.where(race_no() == 1).withColumn(
        "is_open", F.col("page.n_rows") > 0
    )
    transitions = first_races.withColumn(
        "was_open", F.lag("is_open", 1, False).over(race_window)
    ).where("is_open <> was_open")
    meeting_events = expand_to_races(
        transitions.withColumn("meeting_id", meeting_id())
    ).select(*CHANGE_KEY, "is_open")

    events = (
        union_all([versions, meeting_events])
        .groupBy(*CHANGE_KEY)
        .agg(*alias_columns(page="max(page)", is_open="max(is_open)"))
    )
    states = events.withColumns(
        {
            name: F.last(name, ignorenulls=True).over(race_window)
            for name in ("page", "is_open")
        }
    )
    states = states.withColumn("shown", F.when(F.col("is_open"), F.col("page")))
    with_previous = states.withColumns(
        {f"old_{name}": F.lag(name).over(race_window) for name in ("page", "shown")}
    )
    change_type = F.when(F.isnull("old_shown.digest"), "added").when(
        F.isnull("shown.digest"), "removed"
    )
    return with_previous.where("shown.digest IS DISTINCT FROM old_shown.digest").select(
        *CHANGE_KEY,
        *alias_columns(
            change_type=change_type.otherwise("changed"),
            cause="if(page.digest <=> old_page.digest, 'meeting_rule', 'page')",
            old_rows="zeroifnull(old_shown.n_rows)",
            new_rows="zeroifnull(shown.n_rows)",
            capture_id="page.capture_id",
        ),
    )


def dataset_change_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the races added, changed or removed in each dataset per crawl week, with the cause.

    Weeks start on Monday, UTC. The cause is ``page`` if the race's own page changed, or ``meeting_rule`` if only
    race 01 caused the change. Each change is written to ``<output>/<dataset>`` with the race's new ``rows``,
    partitioned by week. Replaying the weeks in order, replacing each changed race's rows, rebuilds the dataset.
    """
    folder = resolve_output_folder(spark, output)
    week_column = {"week_start": utc_week_start("fetched_at")}
    captures = filter_race_captures(read_table(spark, data_dir, "race_pages")).where(
        "accepted"
    )
    weekly_captures = fetch_captures(
        captures,
        get_latest_accepted_ids(captures.withColumns(week_column), "url", "week_start"),
    )
    pages = parse_pages(weekly_captures, *DATASETS.values(), output=folder).withColumns(
        week_column
    )
    changes = materialize(_detect_changes(_build_page_versions(pages)))

    def write_changes(dataset: Dataset) -> None:
        page_rows = pages.where(F.col("kind") == dataset.kind).select(
            "capture_id", _normalised_rows(dataset).alias("rows")
        )
        dataset_changes = changes.where(F.col("dataset") == dataset.name).join(
            page_rows, "capture_id"
        )
        feed = dataset_changes.withColumn(
            "rows", F.expr("if(new_rows > 0, rows, array())")
        )
        write_table(feed, f"{folder}/{dataset.name}", "week_start")

    run_concurrently(
        spark, *(partial(write_changes, dataset) for dataset in DATASETS.values())
    )
    return changes.drop("capture_id")
