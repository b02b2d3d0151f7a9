"""Tests for extracting ticket odds from odds boards. All boards are synthetic."""

from formbook.operators.addresses import with_address
from formbook.operators.boards import get_ticket_odds
from formbook.sources.tables import read_table
from tests.support.runs import get_executed_plan
from tests.support.tables import write_tables


def make_odds_board(
    board_id: int, minutes_to_off: int, *quotes: tuple, bet_type: str = "馬連"
) -> dict:
    quote_structs = [
        dict(combination=combination, odds=odds) for combination, odds in quotes
    ] or None
    return dict(
        board_id=board_id,
        race_id="202401050601",
        bet_type=bet_type,
        minutes_to_off=minutes_to_off,
        quotes=quote_structs,
    )


def test_selects_first_valid_quote_per_ticket_without_window_or_aggregate(
    spark, tmp_path
):
    closing_board = make_odds_board(
        3,
        1,
        ("1-2", "---"),
        ("2-1", "8.5"),
        ("1-3", "4"),
        ("1-2", "2.0"),
        ("1-1", "3"),
        (None, None),
    )
    other_boards = [
        make_odds_board(1, 9, ("4-5", "2")),
        make_odds_board(2, 1, ("4-6", "2")),
        make_odds_board(4, -1, ("4-7", "2")),
    ]
    boards = [
        *other_boards,
        closing_board,
        closing_board,
        make_odds_board(5, 0, bet_type="馬単"),
    ]
    boards_df = read_table(
        spark, write_tables(tmp_path, odds_boards=boards).data_dir, "odds_boards"
    )
    tickets_df = get_ticket_odds(with_address(boards_df))
    assert "Aggregate" not in get_executed_plan(
        tickets_df
    ) and "Window" not in get_executed_plan(tickets_df)
    for actual_df in (tickets_df, get_ticket_odds(boards_df)):
        assert sorted(actual_df.select("legs", "odds").collect()) == [
            ([1, 2], 8.5),
            ([1, 3], 4.0),
        ]
