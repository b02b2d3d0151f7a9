"""Incrementally maintained views of the saved rows, where a race's latest load supersedes earlier ones.

A load may span micro-batches, so the current rows of every race are kept as state. Each micro-batch
merges its rows into the state of the affected races and recomputes the dependent results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.functions.keys import is_race_key, race_month
from formbook.functions.numbers import parse_integer
from formbook.functions.racing import is_start, known_id, parse_win_odds, place
from formbook.operators.relational import alias_columns, filter_latest_version
from formbook.sinks.monthly import MonthlyTables
from formbook.streaming.feed import select_columns, run_stream
from formbook.workspace import materialize, resolve_output_folder

ROW_KEYS = ("race_id", "load_id", "row_id")


def _merge_rows(
    store: MonthlyTables, batch: DataFrame, load_scope: list[str]
) -> DataFrame:
    """Union the batch with its races' stored rows and keep the distinct rows of the latest load per ``load_scope``."""
    rows = batch.where(is_race_key())
    if (stored := store.lookup(rows.select(*store.keys))) is not None:
        rows = rows.unionByName(stored)
    return materialize(filter_latest_version(rows, load_scope, "load_id").distinct())


def match_runners(rows: DataFrame) -> DataFrame:
    """Match card and result rows on race and horse number, using one aggregation over both sides."""
    first_row_template = (
        "min(struct(row_id, horse_id, odds, place)) FILTER (WHERE side = '{}')"
    )
    match_state = (
        F.when(F.isnull("result"), "card_only")
        .when(F.isnull("card"), "result_only")
        .when(F.col("card.horse_id") != F.col("result.horse_id"), "id_conflict")
        .otherwise("matched")
    )
    return (
        rows.where("horse_no IS NOT NULL")
        .groupBy("race_id", "horse_no")
        .agg(
            *alias_columns(
                card=first_row_template.format("card"),
                result=first_row_template.format("result"),
            )
        )
        .select(
            "race_id",
            "horse_no",
            *alias_columns(
                card_row_id="card.row_id",
                result_row_id="result.row_id",
                card_odds="card.odds",
                final_odds="result.odds",
                place="result.place",
                match_state=match_state,
            ),
        )
    )


class CardResultMatcher:
    """Maintain the matches between card entrants and results in ``folder``.

    A stream-stream join cannot retract a match, so both streams are merged into one store instead.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._store = MonthlyTables(
            spark, f"{folder}/tables", ["rows", "matches"], ["race_id"], race_month()
        )

    def _add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if not self._store.has_batch(batch_id):
            rows = _merge_rows(self._store, batch, load_scope=["side", "race_id"])
            self._store.merge(batch_id, rows, match_runners(rows))

    def writer(self, card_rows: DataFrame, result_rows: DataFrame) -> DataStreamWriter:
        """Return a writer that matches the two streams."""
        common_cols = alias_columns(
            horse_no=parse_integer("horse_no"),
            horse_id=known_id("horse_id"),
            odds=parse_win_odds(),
        )
        cards = card_rows.select(
            *ROW_KEYS, *common_cols, *alias_columns(side="'card'", place="int(NULL)")
        )
        results = result_rows.select(
            *ROW_KEYS, *common_cols, *alias_columns(side="'result'", place=place())
        )
        return cards.unionByName(results).writeStream.foreachBatch(self._add_batch)

    def read(self) -> DataFrame:
        """Return the matches as of the last batch."""
        return self._store.read("matches")


class JockeyStandings:
    """Maintain yearly jockey standings in ``folder``.

    A jockey's latest race is a max aggregate and cannot be retracted by subtraction, so each batch
    recomputes the affected months from the stored rides. Months are rolled up into years at read time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._rides = MonthlyTables(
            spark, f"{folder}/state", ["rides"], ["month", "race_id"], F.col("month")
        )
        self._standings = MonthlyTables(
            spark,
            f"{folder}/tables",
            ["months", "standings"],
            ["month"],
            F.col("month"),
        )

    def _add_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._standings.has_batch(batch_id):
            return
        rides = _merge_rows(self._rides, batch, load_scope=["race_id"])
        self._rides.merge(batch_id, rides)
        affected_months = rides.select("month").distinct()
        monthly_aggs = alias_columns(
            starts="count(*)",
            wins="count_if(place = 1)",
            top3="count_if(place <= 3)",
            last_race_id="max(race_id)",
        )
        valid_starts = self._rides.lookup(affected_months).where(
            "started AND jockey_id IS NOT NULL"
        )
        self._standings.merge(
            batch_id,
            affected_months,
            valid_starts.groupBy("month", "jockey_id").agg(*monthly_aggs),
        )

    def writer(self, result_rows: DataFrame) -> DataStreamWriter:
        """Return a writer that updates the standings from a stream of results."""
        ride_cols = alias_columns(
            month=race_month(),
            jockey_id=known_id("jockey_id"),
            place=place(),
            started=is_start(),
        )
        return result_rows.select(*ROW_KEYS, *ride_cols).writeStream.foreachBatch(
            self._add_batch
        )

    def read(self) -> DataFrame:
        """Return the standings as of the last batch."""
        yearly_aggs = alias_columns(
            starts="sum(starts)",
            wins="sum(wins)",
            top3="sum(top3)",
            last_race_id="max(last_race_id)",
        )
        year = F.year("month").alias("race_year")
        return (
            self._standings.read("standings")
            .groupBy(year, "jockey_id")
            .agg(*yearly_aggs)
        )


def stream_card_result_match(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Match card entrants with results regardless of arrival order, keeping unmatched rows from both sides."""
    folder = resolve_output_folder(spark, output)
    matcher = CardResultMatcher(spark, folder)
    runner_cols = (*ROW_KEYS, "saved_at", "horse_no", "horse_id", "win_odds")
    sources = {
        "card_rows": select_columns(*runner_cols),
        "result_rows": select_columns(*runner_cols, "finish"),
    }
    run_stream(spark, data_dir, sources, matcher.writer, folder, follow)
    return matcher.read()


def stream_jockey_standings(
    spark: SparkSession,
    data_dir: str,
    *,
    follow: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update yearly jockey standings, retracting results that are later amended."""
    folder = resolve_output_folder(spark, output)
    standings = JockeyStandings(spark, folder)
    select_rides = select_columns(*ROW_KEYS, "saved_at", "jockey_id", "finish")
    run_stream(
        spark, data_dir, {"result_rows": select_rides}, standings.writer, folder, follow
    )
    return standings.read()
