"""Reference parsers for the archive's four datasets. A parser returns None if its table is missing from the page."""

import re
from collections.abc import Callable
from functools import cache
from itertools import batched
from operator import itemgetter

from tests.brute_force.tree import Element, parse
from tests.brute_force.values import (
    CELL_COLUMNS,
    LABELS,
    PAST_FIELDS,
    RUNNER_FIELDS,
    parse_day,
    is_race_key,
    deduplicate_by,
)
from tests.support.tables import Tables

PAGE_KINDS = {"": "root", "raceresult.html": "result", "umabashira.html": "card"}
DATASET_KINDS = {
    "named": "root",
    "results": "result",
    "payouts": "result",
    "cards": "card",
}


def race_name(page: Element) -> str:
    title = page.first("title")
    heading = page.first("h1")
    prefix, separator, _ = (title.tight if title else "").partition("【")
    return prefix.strip() if separator else heading.tight if heading else "Unknown"


def named_grid(page: Element) -> list[list[Element]] | None:
    candidates = [
        body
        for container in page.all(None, "DbTable", "resulttable")
        for body in container.all("tbody")
    ]
    body = next((body for body in page.all("tbody") if body in candidates), None)
    return body and [row.all("td") for row in body.all("tr")]


def result_grid(page: Element) -> list[list[Element]] | None:
    table = page.first("table", "resulttable")
    return table and [
        row.children("td") for row in (table.first("tbody") or table).children("tr")
    ]


def payout_grid(page: Element) -> list[list[Element]] | None:
    table = (container := page.first("div", "haraimodoshi")) and container.first(
        "table"
    )
    return table and [row.all("td") for row in table.all("tr")]


def _extract_runner_cells(grid: list[list[Element]]) -> list[dict[str, Element]]:
    return [
        dict(zip(CELL_COLUMNS, cells))
        for cells in grid
        if len(cells) >= len(CELL_COLUMNS)
    ]


def read_named(page: Element) -> list[dict] | None:
    def extract_text(column: str, cell: Element) -> str:
        return (
            (column in ("horse_name", "jockey", "trainer") and cell.first("a")) or cell
        ).tight

    race_fields = {"race_name": race_name(page)}
    grid = named_grid(page)
    return grid and [
        race_fields | {key: extract_text(key, cell) for key, cell in row.items()}
        for row in _extract_runner_cells(grid)
    ]


def read_results(page: Element) -> list[dict] | None:
    def extract_link_id(cell: Element) -> str:
        segments = re.findall("[^/]+", getattr(cell.first("a"), "href", None) or "")
        return segments[-1] if segments else ""

    id_sources = {
        "horse_id": "horse_name",
        "jockey_id": "jockey",
        "trainer_id": "trainer",
    }
    grid = result_grid(page)
    return grid and [
        {name: cell.text for name, cell in row.items()}
        | {name: extract_link_id(row[source]) for name, source in id_sources.items()}
        for row in _extract_runner_cells(grid)
    ]


def extract_bet_cells(grid: list[list[Element]]) -> list[tuple[Element, ...]]:
    return [
        bet_cells
        for cells in grid
        for bet_cells in batched(cells, 3)
        if len(bet_cells) == 3
    ]


def read_payouts(page: Element) -> list[dict] | None:
    grid = payout_grid(page)
    return grid and [
        {
            "bet_type": bet_type.tight,
            "combination": combination,
            "payout_yen": re.sub("[,円]", "", price),
        }
        for bet_type, combinations, prices in extract_bet_cells(grid)
        for combination, price in zip(combinations.tokens, prices.tokens)
    ]


class CardLine:
    def __init__(self, row: Element):
        self.printed = row.first("th").text
        self.label = "".join(self.printed.split("\n"))
        self.field = next(
            (field for field, keyword in LABELS.items() if keyword in self.label), None
        )
        self.cells = row.children("td")
        self.run_class = next(
            (name for name in row.classes if name.startswith("zensou")), None
        )
        run_match = re.fullmatch("zensou([0-9]+)", self.run_class or "")
        self.run_no = run_match and int(run_match[1])


def parse_card_lines(page: Element) -> list[CardLine] | None:
    table = page.first("table", "megamoriTable")
    return table and [
        CardLine(row)
        for row in (table.first("tbody") or table).children("tr")
        if row.first("th")
    ]


def count_runners(lines: list[CardLine]) -> int:
    return next(
        (len(line.cells) for line in lines if LABELS["horse_no"] in line.printed), 0
    )


def parse_runner_fields(field: str, cell: Element) -> dict:
    link = cell.first("a", "bamei")
    spans = cell.all("span")
    if field == "horse_name":
        id_match = link and re.search(r"([^/]*)/[^/]*\Z", link.href or "")
        return {"horse_name": link and link.text, "horse_id": id_match and id_match[1]}
    if field == "win_odds":
        return (
            {"win_odds": spans[0].text, "popularity": spans[1].text.strip("()")}
            if spans[1:]
            else {}
        )
    return {field: cell.text}


def _parse_past_run_fields(cell: Element) -> dict:
    def find_list_items(row: Element) -> list[Element]:
        return [item for ul in row.all("ul", "daybaba")[:1] for item in ul.all("li")]

    field_selectors: list[tuple[int, str, Callable]] = [
        (0, "meeting date course", find_list_items),
        (0, "finish", lambda row: row.all("p", "cyakuJun")),
        (1, "race_name", lambda row: row.all("div", "zensoname")),
        (2, "popularity race_time last_3f pace", lambda row: row.all("span")),
        (4, "passing_order", lambda row: [row]),
        (7, "winner_margin", lambda row: [row]),
    ]
    rows = [
        row for table in cell.all("table", "zensouTable")[:1] for row in table.all("tr")
    ]
    matches = [
        (names.split(), selector(rows[index]))
        for index, names, selector in field_selectors
        if index < len(rows)
    ]
    return {
        name: element.text
        for names, elements in matches
        if len(elements) >= len(names)
        for name, element in zip(names, elements)
    }


def _parse_entrant(lines: list[CardLine], column: int) -> dict:
    entrant, runs = dict.fromkeys(RUNNER_FIELDS), {}
    for line in lines:
        if line.field and len(line.cells) == count_runners(lines):
            runner_fields = parse_runner_fields(line.field, line.cells[column])
            entrant |= {
                name: value
                for name, value in runner_fields.items()
                if value is not None
            }
        cells = [cell for cell in line.cells if "BeforRaces" not in cell.classes]
        if (
            line.run_no is not None
            and column < len(cells)
            and (run_fields := _parse_past_run_fields(cells[column]))
        ):
            runs.setdefault(line.run_no, dict.fromkeys(PAST_FIELDS)).update(run_fields)
    return entrant | {"runs": runs}


def read_cards(page: Element) -> list[dict] | None:
    lines = parse_card_lines(page)
    return lines and [
        _parse_entrant(lines, column)
        for column in reversed(range(count_runners(lines)))
    ]


READERS = {
    "named": read_named,
    "results": read_results,
    "payouts": read_payouts,
    "cards": read_cards,
}


@cache
def page_rows(dataset: str, html: str | None) -> list[dict] | None:
    return READERS[dataset](parse(html))


def classify_captures(captures: list[dict]) -> list[dict]:
    """Deduplicate captures by ID, sort them oldest first, and add `kind`, `race_id` and `accepted`."""
    result = []
    for capture in sorted(
        deduplicate_by(captures, "capture_id"),
        key=itemgetter("fetched_at", "capture_id"),
    ):
        url_match = re.fullmatch(
            r"https://races\.example/db/race/([^/]*)/(.*)", capture["url"]
        )
        kind = (
            PAGE_KINDS.get(url_match[2], "other")
            if url_match and is_race_key(url_match[1])
            else "other"
        )
        status = capture["status"]
        accepted = (
            status == 200
            if kind == "root"
            else status is not None and status not in range(400, 600)
        )
        result.append(
            capture
            | {
                "kind": kind,
                "race_id": None if kind == "other" else url_match[1],
                "accepted": accepted,
            }
        )
    return result


def get_latest_pages(captures: list[dict], *kinds: str) -> list[dict]:
    kinds = kinds or PAGE_KINDS.values()
    return deduplicate_by(
        (
            page
            for page in classify_captures(captures)
            if page["accepted"] and page["kind"] in kinds
        ),
        "url",
    )


def extract_dataset_rows(captures: list[dict], dataset: str) -> list[dict]:
    """Return a dataset's untyped rows with their source capture IDs, dropping meetings with no rows for race 01."""
    rows = [
        {
            "race_id": page["race_id"],
            "race_date": parse_day(page["race_id"][:8]),
            "row_no": row_no,
        }
        | {"capture_id": page["capture_id"]}
        | row
        for page in get_latest_pages(captures, DATASET_KINDS[dataset])
        for row_no, row in enumerate(page_rows(dataset, page["html"]) or [], 1)
    ]
    race_ids = {row["race_id"] for row in rows}
    return [row for row in rows if row["race_id"][:10] + "01" in race_ids]


@cache
def dataset_rows(tables: Tables, dataset: str) -> list[dict]:
    return extract_dataset_rows(tables["race_pages"], dataset)
