"""Incrementally upsert incoming pages into each dataset's tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.datasets import CARDS, NAMED_RESULTS, PAYOUTS, RESULTS, Dataset
from formbook.datasets.past_runs import explode_past_runs
from formbook.functions.keys import meeting_id, race_month, race_no
from formbook.operators.extraction import (
    parse_current_pages,
    row_count,
    explode_typed_rows,
)
from formbook.operators.relational import alias_columns
from formbook.sinks.monthly import MonthlyTables
from formbook.streaming.feed import filter_accepted_pages, run_stream
from formbook.workspace import resolve_output_folder

TableTransform = Callable[[DataFrame], DataFrame]
CARD_TABLES: Mapping[str, TableTransform] = {
    "entrants": lambda cards: cards.drop("past_runs"),
    "past_runs": lambda cards: explode_past_runs(
        cards, "race_id", "row_no", "capture_id", "horse_no", "horse_id"
    ),
}


class PageIngest:
    """Ingest a dataset into ``folder``, as one table or as several ``tables`` that are committed together.

    Each micro-batch parses its latest page per race and upserts it into the race's monthly partition,
    replacing any earlier page. Meetings without a non-empty race 01 are filtered out at read time, so
    their rows are stored but stay hidden until that race arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        dataset: Dataset,
        folder: str,
        tables: Mapping[str, TableTransform] | None = None,
    ):
        self._dataset, self._folder = dataset, folder
        self._tables = tables or {dataset.name: lambda rows: rows}
        table_names = ["pages", *self._tables]
        version_cols = ["fetched_at", "capture_id"]
        self._store = MonthlyTables(
            spark,
            f"{folder}/tables",
            table_names,
            ["race_id"],
            race_month(),
            version_cols,
        )

    def add_batch(self, captures: DataFrame, batch_id: int) -> None:
        """Parse and upsert a micro-batch of captures, skipping it if it is already committed."""
        if self._store.has_batch(batch_id):
            return
        parsed = parse_current_pages(captures, self._dataset, output=self._folder)
        pages = parsed.withColumn("page_rows", row_count(self._dataset)).drop(
            self._dataset.name
        )
        rows = explode_typed_rows(parsed, self._dataset, "capture_id")
        self._store.merge(
            batch_id, pages, *(transform(rows) for transform in self._tables.values())
        )

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        """Return a writer that ingests a stream of captures."""
        return captures.writeStream.foreachBatch(self.add_batch)

    def read(self) -> list[DataFrame]:
        """Read all tables from one snapshot, keeping only meetings with a non-empty race 01."""
        pages, *tables = self._store.snapshot("pages", *self._tables)
        ready_meetings = pages.where(
            (race_no() == 1) & (F.col("page_rows") > 0)
        ).select(meeting_id().alias("opened"))
        return [
            table.join(ready_meetings, meeting_id() == F.col("opened"), "left_semi")
            for table in tables
        ]


def _run_ingest(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    output: str | None,
    follow: bool,
    tables: Mapping[str, TableTransform] | None = None,
) -> list[DataFrame]:
    folder = resolve_output_folder(spark, output)
    ingest = PageIngest(spark, dataset, folder, tables)
    run_stream(
        spark,
        data_dir,
        {"race_pages": filter_accepted_pages(dataset.kind)},
        ingest.writer,
        folder,
        follow,
    )
    return ingest.read()


def stream_named_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert pages into the named results table, replacing a race's rows when its page is amended."""
    (named_rows,) = _run_ingest(spark, data_dir, NAMED_RESULTS, output, follow)
    return named_rows


def stream_results_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert pages into the results table, handling restarts, amended pages and a late-arriving race 01."""
    (results,) = _run_ingest(spark, data_dir, RESULTS, output, follow)
    return results


def stream_payouts_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert result pages into the payouts table, handling restarts and corrections."""
    (payouts,) = _run_ingest(spark, data_dir, PAYOUTS, output, follow)
    return payouts


def stream_cards_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Upsert new and refreshed race cards into the entrants and past-runs tables, keeping the two consistent."""
    entrants, past_runs = _run_ingest(
        spark, data_dir, CARDS, output, follow, CARD_TABLES
    )
    run_counts = past_runs.groupBy("race_id", "row_no").agg(
        *alias_columns(runs="int(count(*))")
    )
    entrants_with_counts = entrants.join(run_counts, ["race_id", "row_no"], "left")
    return entrants_with_counts.selectExpr(
        *entrants.columns, "zeroifnull(runs) AS past_count"
    )
