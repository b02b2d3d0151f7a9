"""Closing odds for two- and three-horse bets, taken from pre-race odds boards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.arrays import evaluate_once
from formbook.functions.bets import MULTI_HORSE_BETS, legs
from formbook.functions.keys import is_race_key
from formbook.functions.numbers import number
from formbook.operators.addresses import ADDRESS, filter_by_address
from formbook.operators.relational import alias_columns, first_per_key

BOARD_KEY = ["race_id", "bet_type"]
TICKET_KEY = [*BOARD_KEY, "legs"]


def get_closing_boards(odds_boards: DataFrame) -> DataFrame:
    """Return the latest pre-race board for each race and multi-horse bet type, regardless of its contents.

    Boards with an ``address`` column are filtered by address, which avoids sorting their quotes.
    """
    is_multi_horse = F.col("bet_type").isin(*(bet.name for bet in MULTI_HORSE_BETS))
    pre_race_df = odds_boards.where(
        is_multi_horse & is_race_key() & (F.col("minutes_to_off") >= 0)
    )
    closing_df = first_per_key(
        pre_race_df, BOARD_KEY, ["minutes_to_off", F.desc("board_id")]
    )
    if (
        ADDRESS in pre_race_df.columns
        and (boards := filter_by_address(pre_race_df, closing_df)) is not None
    ):
        return boards
    return closing_df.drop(ADDRESS)


def _parse_unique_quotes(quotes_col: str) -> Column:
    """Parse a board's quotes and keep the first valid quote for each ticket."""

    def parse_quote(quote: Column, index: Column) -> Column:
        return F.struct(
            *alias_columns(
                legs=legs(quote["combination"]), at=index, odds=number(quote["odds"])
            )
        )

    def deduplicate(sorted_quotes: Column) -> Column:
        return F.filter(
            sorted_quotes,
            lambda quote, i: ~quote["legs"].eqNullSafe(
                F.get(sorted_quotes, i - 1)["legs"]
            ),
        )

    valid_quotes = F.filter(
        F.transform(quotes_col, parse_quote),
        lambda quote: quote["legs"].isNotNull() & (quote["odds"] >= 1),
    )
    return evaluate_once(F.sort_array(valid_quotes), deduplicate)


def get_ticket_odds(odds_boards: DataFrame) -> DataFrame:
    """Return ``TICKET_KEY`` and ``odds`` from the first valid quote for each ticket on the closing boards.

    Each task processes one board at a time. The result is partitioned by ``BOARD_KEY``, so joining on that key
    does not shuffle it again.
    """
    boards = get_closing_boards(odds_boards).repartition(*BOARD_KEY)
    return boards.select(*BOARD_KEY, F.inline(_parse_unique_quotes("quotes"))).select(
        *TICKET_KEY, "odds"
    )
