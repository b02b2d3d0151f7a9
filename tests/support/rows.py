"""Row builders for the input tables. All values are synthetic."""

from datetime import UTC, datetime, timedelta
from itertools import count

from formbook.functions.keys import DEFAULT_SITE, PAGE_NAMES

# Start well above the sample tables' IDs so generated rows can be mixed in without collisions.
FIRST_GENERATED_ID = 10**9
_IDS = count(FIRST_GENERATED_ID)


def make_timestamp(seconds: float) -> datetime:
    return datetime(2026, 2, 1, 23, tzinfo=UTC) + timedelta(seconds=seconds)


def url(race_id: str, kind: str) -> str:
    return f"{DEFAULT_SITE}/db/race/{race_id}/{PAGE_NAMES[kind]}"


def make_capture(
    race_id: str, kind: str, html: str | None, at: float = 0, **overrides: object
) -> dict:
    metadata = dict(
        capture_id=next(_IDS),
        url=url(race_id, kind),
        fetched_at=make_timestamp(at),
        status=200,
    )
    return metadata | {"html": html} | overrides


def make_raw_capture(race_id: str, body: bytes | None, **overrides: object) -> dict:
    return make_capture(race_id, "result", None, body=body, **overrides)


def make_saved_row(
    race_id: str, load_id: int = 1, at: float = 0, **cells: object
) -> dict:
    keys = dict(
        row_id=next(_IDS),
        load_id=load_id,
        saved_at=make_timestamp(at),
        race_id=race_id,
        race_date=race_id[:8],
    )
    return keys | {
        name: str(value) if isinstance(value, int | float) else value
        for name, value in cells.items()
    }


def result(race_id: str, number: int, **overrides: object) -> dict:
    """Return a saved result row for horse ``number``. The finishing position defaults to ``number``."""
    ids = dict(horse_id=f"{number:04d}", jockey_id=f"{number:03d}", trainer_id="07")
    defaults = dict(
        finish=number,
        horse_no=number,
        popularity=number,
        win_odds=number + 0.5,
        sex_age="牡4",
    )
    return make_saved_row(
        race_id, **defaults | ids | {"horse_name": f"ウマ{number}"} | overrides
    )


def make_payout_row(
    race_id: str,
    bet_type: str | None,
    combination: object,
    yen: object,
    **overrides: object,
) -> dict:
    return make_saved_row(
        race_id, bet_type=bet_type, combination=combination, payout_yen=yen, **overrides
    )


def make_card_row(race_id: str, number: int, **overrides: object) -> dict:
    return make_saved_row(
        race_id,
        **dict(horse_no=number, horse_id=f"{number:04d}", win_odds=number + 0.5)
        | overrides,
    )


def make_request(
    dataset: str, start: str | None, end: str | None, venues: list | None = None
) -> dict:
    settings = dict(dataset=dataset, start_date=start, end_date=end, venue_codes=venues)
    return dict(request_id=next(_IDS), requested_at=make_timestamp(0)) | settings


def make_export_file(
    dataset: str, body: str | bytes | None, path: str = "run/file.csv", at: float = 0
) -> dict:
    encoded = body.encode("utf-8-sig") if isinstance(body, str) else body
    return dict(
        file_id=next(_IDS),
        dataset=dataset,
        file_path=path,
        written_at=make_timestamp(at),
        body=encoded,
    )
