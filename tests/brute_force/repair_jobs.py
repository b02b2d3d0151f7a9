"""Reference implementations of the parse recovery jobs. Each job's function shares its name and returns expected rows."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import cache
from itertools import batched, zip_longest

from tests.brute_force import pages
from tests.brute_force.page_jobs import Rows, race_payouts
from tests.brute_force.tree import Element, parse
from tests.brute_force.values import (
    CELL_COLUMNS,
    LABELS,
    RUNNER_FIELDS,
    parse_day,
    pick,
    typed_payout,
    typed_result,
)
from tests.support.tables import Tables

# Expected column headers of a results table, from left to right.
CELL_HEADERS = "着順 枠番 馬番 馬名 性齢 斤量 騎手 人気 単勝オッズ タイム 着差 通過順 上がり3F 調教師 馬体重".split()
LEGS_BY_BET_TYPE = {
    "単勝": 1,
    "複勝": 1,
    "枠連": 2,
    "馬連": 2,
    "ワイド": 2,
    "馬単": 2,
    "3連複": 3,
    "3連単": 3,
}


@cache
def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(
        substitution_cost,
        edit_distance(left[1:], right) + 1,
        edit_distance(left, right[1:]) + 1,
    )


def _extract_with_meeting_filter(
    tables: Tables, kind: str, read: Callable[[Element], Rows]
) -> list[dict]:
    rows = [
        {
            "race_id": page["race_id"],
            "race_date": parse_day(page["race_id"][:8]),
            "row_no": row_no,
        }
        | row
        for page in pages.get_latest_pages(tables["race_pages"], kind)
        for row_no, row in enumerate(read(parse(page["html"])), 1)
    ]
    race_ids = {row["race_id"] for row in rows}
    return [row for row in rows if row["race_id"][:10] + "01" in race_ids]


@cache
def _best_header_assignment(
    headings: tuple[str, ...],
) -> tuple[int | None, tuple[int, ...]]:
    """Assign fields to headings with minimum total edit distance, using dynamic programming over heading subsets."""
    if len(headings) < len(CELL_HEADERS):
        return None, tuple(range(len(CELL_HEADERS)))
    best = {0: (0, ())}
    for expected_header in CELL_HEADERS:
        distances = [edit_distance(expected_header, heading) for heading in headings]
        previous_best = best
        best = {}
        for used_mask, (cost, positions) in previous_best.items():
            for position, distance in enumerate(distances):
                if (next_mask := used_mask | 1 << position) != used_mask:
                    candidate = cost + distance, (*positions, position)
                    best[next_mask] = min(candidate, best.get(next_mask, candidate))
    return min(best.values())


def _parse_results_by_header(page: Element) -> Rows:
    for cells in pages.result_grid(page) or []:
        if len(cells) >= len(CELL_COLUMNS):
            headings = page.first("table", "resulttable").first("tr").children("th")
            cost, positions = _best_header_assignment(
                tuple(heading.text for heading in headings)
            )
            cells_by_name = {
                name: cells[position] if position < len(cells) else None
                for name, position in zip(CELL_COLUMNS, positions)
            }
            row = {name: cell and cell.text for name, cell in cells_by_name.items()}
            for id_column, name in {
                "horse_id": "horse_name",
                "jockey_id": "jockey",
                "trainer_id": "trainer",
            }.items():
                row[id_column] = (
                    cells_by_name[name]
                    and (getattr(cells_by_name[name].first("a"), "href", None) or "")
                    .strip("/")
                    .split("/")[-1]
                )
            yield row | {
                "moved_fields": sum(
                    index != position for index, position in enumerate(positions)
                ),
                "header_cost": cost,
            }


def moved_column_recovery(tables: Tables) -> Rows:
    return map(
        typed_result,
        _extract_with_meeting_filter(tables, "result", _parse_results_by_header),
    )


def _parse_payout_lines(page: Element) -> Rows:
    table = (container := page.first("div", "haraimodoshi")) and container.first(
        "table"
    )
    for row in table.all("tr") if table else []:
        for bet_cells in batched(
            (cell for cell in row.all(None) if cell.tag in ("td", "th")), 3
        ):
            if len(bet_cells) == 3 and any(cell.tag == "td" for cell in bet_cells):
                combinations = list(filter(None, bet_cells[1].lines))
                price_tokens = (
                    token.strip()
                    for line in bet_cells[2].lines
                    for token in re.findall("[^円]*円?", line)
                )
                prices = [re.sub("[,円]", "", token) for token in price_tokens if token]
                verdict = None if len(combinations) == len(prices) else "ambiguous"
                for combination, price in zip_longest(combinations, prices):
                    yield dict(
                        bet_type=bet_cells[0].tight,
                        combination=combination,
                        payout_yen=price,
                        verdict=verdict,
                    )


def payout_pair_recovery(tables: Tables) -> Rows:
    def get_payout_key(row: dict) -> tuple:
        return tuple(
            pick(row, "race_id", "bet_type", "combination", "payout_yen").values()
        )

    baseline_keys = set(map(get_payout_key, race_payouts(tables)))
    for row in map(
        typed_payout,
        _extract_with_meeting_filter(tables, "result", _parse_payout_lines),
    ):
        yield row | {
            "verdict": row["verdict"]
            or ("same" if get_payout_key(row) in baseline_keys else "recovered")
        }


def _enumerate_token_groupings(
    tokens: list[str], is_valid: Callable[[str], bool]
) -> Iterator[list[str]]:
    stack = [([], 0)]
    while stack:
        values, start = stack.pop()
        if start == len(tokens):
            yield values
        for end in range(start + 1, min(start + 30, len(tokens)) + 1):
            if is_valid(value := "".join(tokens[start:end])):
                stack.append(([*values, value], end))


def _align_payout_tokens(
    bet_type: str, combinations: list[str], prices: list[str]
) -> tuple[str, list]:
    def is_valid_combination(text: str) -> bool:
        legs = text.split("-")
        has_valid_leg_count = (
            len(legs) == LEGS_BY_BET_TYPE[bet_type]
            if bet_type in LEGS_BY_BET_TYPE
            else len(legs) <= 3
        )
        return has_valid_leg_count and all(
            re.fullmatch("[0-9][0-9]?", leg) for leg in legs
        )

    def is_valid_price(text: str) -> bool:
        amount = int(re.sub("[^0-9]", "", text) or 0)
        yen_suffix = "円" * ("円" in "".join(prices))
        return 10 <= amount < 10**18 and text in (
            f"{amount}{yen_suffix}",
            f"{amount:,}{yen_suffix}",
        )

    combination_groupings = list(
        _enumerate_token_groupings(combinations, is_valid_combination)
    )
    price_groupings = list(_enumerate_token_groupings(prices, is_valid_price))
    alignments = sorted(
        (
            list(zip(left, right))
            for left in combination_groupings
            for right in price_groupings
            if len(left) == len(right)
        ),
        key=len,
    )
    if not alignments:
        return "unreadable", []
    if len(alignments) > 1 and len(alignments[-1]) == len(alignments[-2]):
        return "ambiguous", []
    return (
        "as_printed"
        if len(alignments[-1]) == len(combinations) == len(prices)
        else "rejoined"
    ), alignments[-1]


def payout_token_alignment(tables: Tables) -> Rows:
    for page in pages.get_latest_pages(tables["race_pages"], "result"):
        for bet_no, (bet_type, combinations, prices) in enumerate(
            pages.extract_bet_cells(pages.payout_grid(parse(page["html"])) or []), 1
        ):
            state, pairs = _align_payout_tokens(
                bet_type.tight, combinations.tokens, prices.tokens
            )
            bet = dict(
                race_id=page["race_id"],
                bet_no=bet_no,
                bet_type=bet_type.tight,
                state=state,
            )
            for pair_no, (combination, price) in enumerate(pairs, 1):
                yield bet | dict(
                    pair_no=pair_no,
                    combination=combination,
                    payout_yen=int(re.sub("[,円]", "", price)),
                )
            if not pairs:
                yield bet | dict.fromkeys(["pair_no", "combination", "payout_yen"])


def _normalize_label(label: str) -> str:
    normalized = unicodedata.normalize("NFKC", label)
    return "".join(
        char
        for char in normalized
        if unicodedata.category(char).startswith(("L", "Nd"))
    )


def _recover_entrants(page: Element) -> Rows:
    lines = pages.parse_card_lines(page) or []
    fields_by_label = {
        _normalize_label(label): field for field, label in LABELS.items()
    }
    raw_label_matches = [line for line in lines if "馬番" in line.printed]
    horse_no_lines = raw_label_matches or [
        line for line in lines if _normalize_label(line.label) == "馬番"
    ]
    runner_count = len(horse_no_lines[0].cells) if horse_no_lines else 0
    for column in reversed(range(runner_count)):
        matched_fields, fallback_fields = {}, {}
        for line in lines:
            if len(line.cells) == runner_count and (
                field := line.field or fields_by_label.get(_normalize_label(line.label))
            ):
                values = pages.parse_runner_fields(field, line.cells[column])
                (matched_fields if line.field else fallback_fields).update(
                    {name: value for name, value in values.items() if value is not None}
                )
        recovery_stats = {
            "recovered_fields": len(fallback_fields.keys() - matched_fields.keys()),
            "size_recovered": not raw_label_matches,
        }
        yield dict.fromkeys(
            RUNNER_FIELDS
        ) | fallback_fields | matched_fields | recovery_stats


def card_label_recovery(tables: Tables) -> Rows:
    return iter(_extract_with_meeting_filter(tables, "card", _recover_entrants))
