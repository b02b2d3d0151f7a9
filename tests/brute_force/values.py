"""Helpers for parsing scalar values and processing raw rows."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from decimal import Decimal
from math import isfinite
from operator import itemgetter

RESULT_COLUMNS = (
    "finish frame_no horse_no horse_name horse_id sex_age carried_weight jockey jockey_id popularity "
    "win_odds race_time margin passing_order last_3f trainer trainer_id body_weight"
).split()
CELL_COLUMNS = [name for name in RESULT_COLUMNS if not name.endswith("_id")]


def group_by(rows: Iterable[dict], *keys: str | Callable) -> dict[object, list[dict]]:
    key = keys[0] if callable(keys[0]) else itemgetter(*keys)
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def pick(row: dict, *names: str) -> dict:
    return {name: row[name] for name in names}


def omit(row: dict, *names: str) -> dict:
    return {name: value for name, value in row.items() if name not in names}


def deduplicate_by(rows: Iterable[dict], id_column: str) -> list[dict]:
    return list({row[id_column]: row for row in rows}.values())


def parse_day(text: str | None) -> date | None:
    if not re.fullmatch("[0-9]{8}", text or ""):
        return None
    try:
        return date(int(text[:4]), int(text[4:6]), int(text[6:]))
    except ValueError:
        return None


def is_race_key(text: str | None) -> bool:
    digits = re.fullmatch("[0-9]{12}", text or "")
    return bool(
        digits
        and parse_day(text[:8])
        and 1 <= int(text[8:10]) <= 10
        and 1 <= int(text[10:]) <= 12
    )


def number(text: str | None) -> float | None:
    if not text or set(text) - set("0123456789+-.eE \t\n\r\f\v"):
        return None
    try:
        return float(text) if isfinite(float(text)) else None
    except ValueError:
        return None


def parse_int(text: str | None, bits: int = 32) -> int | None:
    if number(text) is None:
        return None
    value = Decimal(text)
    return (
        int(value)
        if value == int(value) and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1)
        else None
    )


def parse_place(finish: str | None) -> int | None:
    return parse_int(finish) if (parse_int(finish) or 0) >= 1 else None


def parse_odds(text: str | None) -> float | None:
    return number(text) if (number(text) or 0) >= 1 else None


def parse_id(text: str | None) -> str | None:
    return text if re.fullmatch("[0-9]+", text or "") else None


def identity(row: dict) -> tuple[str | None, int | None]:
    """Return a horse's base name and birth year."""
    age = re.fullmatch("[牡牝セ]([0-9]{1,2})", row["sex_age"] or "")
    name = (row["horse_name"] or "").partition("(")[0].strip()
    return name or None, int(row["race_id"][:4]) - int(age[1]) if age else None


def typed_result(row: dict) -> dict:
    int_fields = {
        name: parse_int(row[name]) for name in ("frame_no", "horse_no", "popularity")
    }
    float_fields = {
        name: number(row[name]) for name in ("carried_weight", "win_odds", "last_3f")
    }
    return (
        row | int_fields | float_fields | {"race_date": parse_day(row["race_id"][:8])}
    )


def typed_payout(row: dict) -> dict:
    return row | {
        "payout_yen": parse_int(row["payout_yen"], 64),
        "race_date": parse_day(row["race_id"][:8]),
    }


def get_latest_rows(raw_rows: list[dict]) -> list[dict]:
    """Return the deduplicated rows from each race's latest load, sorted by race ID and row ID."""
    races = group_by(
        (
            row
            for row in deduplicate_by(raw_rows, "row_id")
            if is_race_key(row["race_id"])
        ),
        "race_id",
    )
    latest_load_ids = {
        race_id: max(row["load_id"] for row in rows) for race_id, rows in races.items()
    }
    latest_rows = (
        row
        for rows in races.values()
        for row in rows
        if row["load_id"] == latest_load_ids[row["race_id"]]
    )
    return sorted(latest_rows, key=itemgetter("race_id", "row_id"))


# Race card label keywords by runner field, the full list of runner fields, and header suffixes by past-run field.
LABELS = dict(
    frame_no="枠番",
    horse_no="馬番",
    horse_name="馬　名",
    sex_age="性·齢",
    win_odds="単勝",
    carried_weight="斤量",
)
RUNNER_FIELDS = "frame_no horse_no horse_name horse_id sex_age win_odds popularity carried_weight".split()
PAST_FIELDS = {
    "meeting": "開催",
    "date": "日付",
    "course": "コース条件",
    "finish": "着順",
    "race_name": "レース名",
    "popularity": "人気",
    "race_time": "タイム",
    "last_3f": "上がり3F",
    "pace": "ペース",
    "passing_order": "通過順",
    "winner_margin": "勝馬差",
}
