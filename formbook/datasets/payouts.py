"""Parsing of the payout table on a result page.

Each bet spans three adjacent cells: bet type, winning combinations, and the price of each combination.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.datasets.dataset import KEY_HEADERS, Dataset
from formbook.functions.arrays import chunk_cells, zip_shortest
from formbook.functions.numbers import clean_money
from formbook.functions.text import tokens
from formbook.operators.elements import TEXT_NODES, Find, ElementExtractor
from formbook.operators.relational import alias_columns

CELLS_PER_BET = 3


def select_payout_table(row_extractor: ElementExtractor) -> ElementExtractor:
    """Select a page's payout table, applying ``row_extractor`` to each row."""
    return Find("div", "haraimodoshi").first(
        Find("table").first(Find("tr").every(row_extractor))
    )


def parse_bets(table: Column) -> Column:
    """Parse a payout table into an array of bets with ``bet_type``, ``combinations`` and ``prices``.

    Any HTML tag acts as a value delimiter, not just a line break.
    """

    def parse_bet(cells: Column) -> Column:
        type_tokens, combinations, prices = (
            tokens(cells[i]) for i in range(CELLS_PER_BET)
        )
        return F.struct(
            *alias_columns(
                bet_type=F.array_join(type_tokens, ""),
                combinations=combinations,
                prices=prices,
            )
        )

    cell_groups = F.transform(table, lambda cells: chunk_cells(cells, CELLS_PER_BET))
    return F.transform(F.flatten(cell_groups), parse_bet)


def _extract_winning_combinations(bet: Column) -> Column:
    def build_payout(pair: Column) -> Column:
        amount = clean_money(pair["right"])
        return F.struct(
            *alias_columns(
                bet_type=bet["bet_type"], combination=pair["left"], payout_yen=amount
            )
        )

    return F.transform(zip_shortest(bet["combinations"], bet["prices"]), build_payout)


def _extract_payout_rows(table: Column) -> Column:
    return F.flatten(F.transform(parse_bets(table), _extract_winning_combinations))


PAYOUTS = Dataset(
    name="payouts",
    kind="result",
    selection=select_payout_table(Find("td").every(TEXT_NODES)),
    table=lambda selected: selected,
    read_rows=_extract_payout_rows,
    headers=KEY_HEADERS
    | {"bet_type": "券種", "combination": "組番", "payout_yen": "払戻金"},
    numeric={"payout_yen": "bigint"},
)
