"""Views over the rows that earlier runs extracted and saved as text.

Each load saves whole races and supersedes earlier loads of those races. The current rows are the
deduplicated rows from the latest load of each race key. The views take a saved table as stored,
and drop superseded loads and duplicates in steps that combine map-side.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.bets import BetType, legs
from formbook.functions.keys import is_race_key, race_date, race_year
from formbook.functions.numbers import parse_integer
from formbook.functions.racing import (
    is_start,
    known_id,
    parse_win_odds,
    place,
    run_date,
)
from formbook.operators.relational import (
    alias_columns,
    first_per_key,
    filter_latest_version,
    deduplicate_by_id,
)
from formbook.operators.windows import (
    BEFORE,
    THROUGH,
    Framed,
    row_count,
    with_window_aggregates,
)
from formbook.workspace import materialize


def get_latest_loads(saved_df: DataFrame) -> DataFrame:
    """Return the rows from the latest load of each valid race key, including duplicates."""
    return filter_latest_version(saved_df.where(is_race_key()), ["race_id"], "load_id")


def _with_race_date(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"race_date": race_date(), "race_year": race_year()})


def distinct_rows(latest_df: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`get_latest_loads` and derive ``race_date`` and ``race_year`` from the key."""
    return _with_race_date(deduplicate_by_id(latest_df, "row_id"))


def get_current_rows(saved_df: DataFrame) -> DataFrame:
    """Return the current rows, with ``race_date`` and ``race_year`` derived from the key."""
    return distinct_rows(get_latest_loads(saved_df))


def get_invalid_key_rows(saved_df: DataFrame) -> DataFrame:
    """Return the deduplicated rows whose ``race_id`` is malformed."""
    return deduplicate_by_id(saved_df.where(~is_race_key()), "row_id")


def get_runners(saved_df: DataFrame) -> DataFrame:
    """Return the first current row for each race and integer ``horse_no``, with its parsed ``odds``."""
    parsed_df = get_latest_loads(saved_df).withColumn(
        "horse_no", parse_integer("horse_no")
    )
    runners = first_per_key(
        parsed_df.where("horse_no IS NOT NULL"), ["race_id", "horse_no"], ["row_id"]
    )
    return _with_race_date(runners).withColumn("odds", parse_win_odds())


def parse_results(rows: DataFrame) -> DataFrame:
    """Add ``place``, ``won`` and ``odds`` to result rows, and set unknown ids to null."""
    id_columns = {
        name: known_id(name) for name in ("horse_id", "jockey_id", "trainer_id")
    }
    parsed_df = rows.withColumns(
        {**id_columns, "place": place(), "odds": parse_win_odds()}
    )
    return parsed_df.withColumn("won", F.expr("place <=> 1"))


def starts(result_rows: DataFrame) -> DataFrame:
    """Return the current results of horses that started, parsed by :func:`parse_results`."""
    return parse_results(get_current_rows(result_rows).where(is_start()))


def get_starts_with_odds(result_rows: DataFrame) -> DataFrame:
    """Return the starts that have odds, with the implied win probability in ``market_chance``."""
    starts_with_odds = starts(result_rows).where("odds IS NOT NULL")
    return with_race_shares(starts_with_odds, market_chance=1 / F.col("odds"))


def get_placings(result_rows: DataFrame) -> DataFrame:
    """Return each known horse's place in each race, taking the best if it is listed more than once."""
    places = get_latest_loads(result_rows).select(
        "race_id", *alias_columns(horse_id=known_id("horse_id"), place=place())
    )
    return _with_race_date(
        places.dropna()
        .groupBy("race_id", "horse_id")
        .agg(F.min("place").alias("place"))
    )


def valid_payouts(payout_rows: DataFrame) -> DataFrame:
    """Return the first valid current payout for each race, bet type and ``legs``.

    A valid payout has a known bet type, a combination that matches that type and a positive integer amount.
    """
    parsed_df = get_latest_loads(payout_rows).withColumns(
        {"legs": legs(), "payout_yen": parse_integer("payout_yen", "bigint")}
    )
    valid_df = parsed_df.where("legs IS NOT NULL AND payout_yen > 0")
    return _with_race_date(
        first_per_key(valid_df, ["race_id", "bet_type", "legs"], ["row_id"])
    )


def build_payout_maps(payouts: DataFrame, *bet_types: BetType) -> DataFrame:
    """Aggregate valid single-horse payouts into one row per race and bet type.

    ``prices`` maps horse number to payout amount. Horse numbers have at most two digits, so a map has
    at most 100 entries.
    """
    selected_payouts = payouts.where(
        F.col("bet_type").isin(*(bet_type.name for bet_type in bet_types))
    )
    prices = alias_columns(
        prices="map_from_entries(collect_list(struct(legs[0], payout_yen)))"
    )
    return selected_payouts.groupBy("race_id", "bet_type").agg(*prices)


def past_runs(cards: DataFrame) -> DataFrame:
    """Explode current card rows into one row per past run, with ``entry_no``, ``run`` and ``run_date``."""
    entries = cards.selectExpr(
        "* EXCEPT (past_runs)", "posexplode(past_runs) AS (entry_no, run)"
    )
    return entries.where("run IS NOT NULL").withColumns(
        {"entry_no": F.col("entry_no") + 1, "run_date": run_date("run.date")}
    )


def with_race_shares(rows: DataFrame, **values: Column) -> DataFrame:
    """Add each value divided by its race total, or null if the total is zero.

    Races of normal size are summed in a fixed order, so reruns give identical results.
    """
    totals = {name: Framed(F.sum, value) for name, value in values.items()}
    shares = {name: F.try_divide(value, name) for name, value in values.items()}
    return with_window_aggregates(
        rows, ["race_id"], ["horse_no"], **totals
    ).withColumns(shares)


def with_rivals_beaten(placings: DataFrame) -> DataFrame:
    """Add the number of ``rivals`` in the race and ``score``, the fraction beaten. Dead heats count as half."""
    counts = {
        "_field": row_count(),
        "_ahead": row_count(BEFORE),
        "_not_behind": row_count(THROUGH),
    }
    score = "try_divide(_field - (_ahead + _not_behind + 1) / 2, _field - 1) AS score"
    counts_df = with_window_aggregates(placings, ["race_id"], ["place"], **counts)
    return counts_df.selectExpr("*", "_field - 1 AS rivals", score).drop(*counts)


def with_race_totals(rows: DataFrame, **totals: str) -> DataFrame:
    """Add arbitrary per-race SQL aggregates to each row. Intended for results that are read several times.

    Both sides are materialized first, because Spark only splits a skewed join if the join itself shuffles both.
    """
    rows = materialize(rows)
    return rows.join(
        materialize(rows.groupBy("race_id").agg(*alias_columns(**totals))), "race_id"
    )
