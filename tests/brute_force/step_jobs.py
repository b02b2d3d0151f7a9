"""Reference implementations of the single-step jobs. Each job's function shares its name and returns expected rows."""

from collections.abc import Iterator

from formbook.datasets import CARDS
from tests.brute_force import pages
from tests.brute_force.pages import DATASET_KINDS, get_latest_pages, page_rows
from tests.brute_force.tree import Element, parse
from tests.brute_force.values import (
    PAST_FIELDS,
    get_latest_rows,
    parse_day,
    group_by,
    omit,
    pick,
    typed_result,
    parse_int,
)
from tests.support.tables import Tables

Rows = Iterator[dict]


def _parse_pages(tables: Tables, kind: str) -> Iterator[tuple[str, Element]]:
    return (
        (page["race_id"], parse(page["html"]))
        for page in get_latest_pages(tables["race_pages"], kind)
    )


def _extract_without_meeting_filter(tables: Tables, dataset: str) -> Rows:
    for page in get_latest_pages(tables["race_pages"], DATASET_KINDS[dataset]):
        for row_no, row in enumerate(page_rows(dataset, page["html"]) or [], 1):
            yield dict(
                race_id=page["race_id"],
                race_date=parse_day(page["race_id"][:8]),
                row_no=row_no,
            ) | row


def table_shapes(tables: Tables) -> Rows:
    grid_extractors = {
        "named": pages.named_grid,
        "results": pages.result_grid,
        "payouts": pages.payout_grid,
        "cards": lambda page: [
            line.cells for line in pages.parse_card_lines(page) or []
        ],
    }
    for dataset, extract_grid in grid_extractors.items():
        for race_id, page in _parse_pages(tables, DATASET_KINDS[dataset]):
            for row_no, cells in enumerate(extract_grid(page) or [], 1):
                yield dict(
                    dataset=dataset,
                    race_id=race_id,
                    table_row_no=row_no,
                    cells=len(cells),
                )


def race_names(tables: Tables) -> Rows:
    return (
        dict(race_id=race_id, race_name=pages.race_name(page))
        for race_id, page in _parse_pages(tables, "root")
    )


def printed_payouts(tables: Tables) -> Rows:
    for race_id, page in _parse_pages(tables, "result"):
        for bet_no, (bet_type, combinations, prices) in enumerate(
            pages.extract_bet_cells(pages.payout_grid(page) or []), 1
        ):
            yield dict(
                race_id=race_id,
                bet_no=bet_no,
                bet_type=bet_type.tight,
                combinations="|".join(combinations.tokens),
                prices="|".join(prices.tokens),
                unpaired=abs(len(combinations.tokens) - len(prices.tokens)),
            )


def printed_results(tables: Tables) -> Rows:
    return _extract_without_meeting_filter(tables, "results")


def meeting_decisions(tables: Tables) -> Rows:
    for dataset in DATASET_KINDS:
        for meeting_id, rows in group_by(
            _extract_without_meeting_filter(tables, dataset),
            lambda row: row["race_id"][:10],
        ).items():
            race_ids = {row["race_id"] for row in rows}
            yield dict(
                dataset=dataset,
                meeting_id=meeting_id,
                races=len(race_ids),
                row_count=len(rows),
                kept=meeting_id + "01" in race_ids,
            )


def card_field_sizes(tables: Tables) -> Rows:
    for race_id, page in _parse_pages(tables, "card"):
        lines = pages.parse_card_lines(page) or []
        last_run_no = max(
            (line.run_no for line in lines if line.run_no is not None), default=None
        )
        yield dict(
            race_id=race_id,
            field_size=pages.count_runners(lines),
            last_run_no=last_run_no,
        )


def card_labels(tables: Tables) -> Rows:
    lines = (
        dict(race_id=race_id, label=line.label, runner_field=line.field)
        for race_id, page in _parse_pages(tables, "card")
        for line in pages.parse_card_lines(page) or []
    )
    for label_lines in group_by(lines, "label").values():
        yield omit(label_lines[0], "race_id") | dict(
            lines=len(label_lines),
            last_race_id=max(line["race_id"] for line in label_lines),
        )


def card_entrants(tables: Tables) -> Rows:
    return (
        omit(row, "runs") | {"past_count": len(row["runs"])}
        for row in _extract_without_meeting_filter(tables, "cards")
    )


def card_column_order(tables: Tables) -> Rows:
    for race_id, rows in group_by(
        _extract_without_meeting_filter(tables, "cards"), "race_id"
    ).items():
        mismatch_count = sum(
            parse_int(row["horse_no"]) != row["row_no"] for row in rows
        )
        yield dict(race_id=race_id, entrants=len(rows), out_of_place=mismatch_count)


def results_merge(tables: Tables) -> Rows:
    rows = get_latest_rows(tables["result_rows"])
    return (typed_result(omit(row, "saved_at")) for row in rows)


def wide_cards(tables: Tables) -> Rows:
    def get_valid_runs(card: dict) -> list[dict]:
        return [
            run
            for run in card["past_runs"] or []
            if run and run["run_no"] is not None and run["run_no"] >= 0
        ]

    cards = get_latest_rows(tables["card_rows"])
    null_defaults = {
        f"prev{run['run_no']}_{name}": None
        for card in cards
        for run in get_valid_runs(card)
        for name in PAST_FIELDS
    }
    for card in cards:
        cells = (
            (f"prev{run['run_no']}_{name}", run[name])
            for run in get_valid_runs(card)
            for name in PAST_FIELDS
        )
        non_null_values = {
            column: value for column, value in cells if value is not None
        }
        yield pick(card, "row_id", *CARDS.headers) | {
            "race_date": parse_day(card["race_id"][:8])
        } | null_defaults | non_null_values
