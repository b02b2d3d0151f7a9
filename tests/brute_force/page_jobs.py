"""Reference implementations of the page-parsing jobs. Each job's function shares its name and returns expected rows."""

import codecs
import json
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from datetime import date, timedelta
from itertools import pairwise

from tests.brute_force import pages
from tests.brute_force.pages import (
    DATASET_KINDS,
    PAGE_KINDS,
    get_latest_pages,
    dataset_rows,
    classify_captures,
    page_rows,
)
from tests.brute_force.tree import parse
from tests.brute_force.values import (
    PAST_FIELDS,
    RESULT_COLUMNS,
    get_latest_rows,
    parse_day,
    group_by,
    omit,
    deduplicate_by,
    pick,
    parse_place,
    typed_payout,
    typed_result,
    parse_int,
)
from tests.support.tables import Tables

Rows = Iterator[dict]
ALL_VENUES = [f"{code:02d}" for code in range(1, 11)]
RACE_NUMBERS = [f"{number:02d}" for number in range(1, 13)]


def named_results(tables: Tables) -> Rows:
    return (
        omit(row, "race_date", "capture_id") for row in dataset_rows(tables, "named")
    )


def stream_named_ingest(tables: Tables) -> Rows:
    return iter(dataset_rows(tables, "named"))


def stream_results_ingest(tables: Tables) -> Rows:
    return map(typed_result, dataset_rows(tables, "results"))


def race_results(tables: Tables) -> Rows:
    return (omit(row, "capture_id") for row in stream_results_ingest(tables))


def stream_payouts_ingest(tables: Tables) -> Rows:
    return map(typed_payout, dataset_rows(tables, "payouts"))


def race_payouts(tables: Tables) -> Rows:
    return (omit(row, "capture_id") for row in stream_payouts_ingest(tables))


def stream_cards_ingest(tables: Tables) -> Rows:
    return (
        omit(row, "runs") | {"past_count": len(row["runs"])}
        for row in dataset_rows(tables, "cards")
    )


def _with_latest_run(entrant: dict) -> dict:
    latest_run = {
        f"prev1_{name}": entrant["runs"].get(1, {}).get(name) for name in PAST_FIELDS
    }
    other_runs = [
        {"run_no": run_no}
        | {name: run[name] for name in PAST_FIELDS if run[name] is not None}
        for run_no, run in sorted(entrant["runs"].items())
        if run_no != 1
    ]
    other_runs_json = (
        json.dumps(other_runs, ensure_ascii=False, separators=(",", ":"))
        if other_runs
        else None
    )
    return (
        omit(entrant, "runs", "capture_id")
        | latest_run
        | {"other_runs": other_runs_json}
    )


def race_cards(tables: Tables) -> Rows:
    return map(_with_latest_run, dataset_rows(tables, "cards"))


def card_past_runs(tables: Tables) -> Rows:
    for entrant in dataset_rows(tables, "cards"):
        for run_no, run in entrant["runs"].items():
            run_fields = {f"past_{name}": value for name, value in run.items()}
            yield pick(entrant, "race_id", "row_no", "horse_no", "horse_id") | {
                "run_no": run_no
            } | run_fields


def card_labelled_cells(tables: Tables) -> Rows:
    for page in get_latest_pages(tables["race_pages"], "card"):
        lines = pages.parse_card_lines(parse(page["html"])) or []
        runner_count = pages.count_runners(lines)
        for line_no, line in enumerate(lines, 1):
            if len(line.cells) == runner_count and line.run_no is None:
                for row_no, cell in enumerate(reversed(line.cells), 1):
                    yield dict(
                        race_id=page["race_id"],
                        line_no=line_no,
                        row_no=row_no,
                        field_size=runner_count,
                        label=line.label,
                        runner_field=line.field,
                        cell_text=cell.text,
                    )


def selected_elements(tables: Tables) -> Rows:
    for page in tables["pages"]:
        root = parse(page["html"])
        selections = {
            "title": root.all("title")[:1],
            "heading": root.all("h1")[:1],
            "nav_links": [link for nav in root.all("nav")[:1] for link in nav.all("a")],
            "ads": root.all("div", "ad"),
            "top_paragraphs": [
                child
                for article in root.all("article")[:1]
                for child in article.children("p")
            ],
        }
        for selection, elements in selections.items():
            for match_no, element in enumerate(elements, 1):
                yield dict(
                    page_id=page["page_id"],
                    selection=selection,
                    match_no=match_no,
                    element_text=element.text,
                    tight_text=element.tight,
                    token_count=len(element.tokens),
                    href=element.href,
                )


def html_table_cells(tables: Tables) -> Rows:
    for page in get_latest_pages(tables["race_pages"], "other", *PAGE_KINDS.values()):
        for table_no, table in enumerate(parse(page["html"]).all("table"), 1):
            table_rows = [
                row for row in table.all("tr") if row.enclosing("table") is table
            ]
            for row_no, row in enumerate(table_rows, 1):
                for cell_no, cell in enumerate(row.children("td", "th"), 1):
                    yield dict(
                        url=page["url"],
                        table_no=table_no,
                        row_no=row_no,
                        cell_no=cell_no,
                        is_header=cell.tag == "th",
                        cell_text=cell.text,
                        first_href=getattr(cell.first("a"), "href", None),
                    )


def _most_frequent(values: list[str]) -> str | None:
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def entity_links(tables: Tables) -> Rows:
    links = []
    for page in get_latest_pages(tables["race_pages"]):
        for link in parse(page["html"]).all("a"):
            path = re.split("[?#]", link.href or "")[0].removeprefix(
                "https://races.example"
            )
            if target := re.fullmatch("/db/(horse|jockey|trainer)/([0-9]+)/?", path):
                links.append(
                    {
                        "target": target.groups(),
                        "text": link.text,
                        "race_id": page["race_id"],
                    }
                )
    for (entity, entity_id), target_links in group_by(links, "target").items():
        race_ids = {link["race_id"] for link in target_links}
        yield dict(
            entity=entity,
            entity_id=entity_id,
            entity_name=_most_frequent(
                [link["text"] for link in target_links if link["text"]]
            ),
            links=len(target_links),
            races=len(race_ids),
            first_date=parse_day(min(race_ids)[:8]),
            last_date=parse_day(max(race_ids)[:8]),
        )


def race_summaries(tables: Tables) -> Rows:
    venue_names = {row["venue"]: row["venue_name"] for row in tables["venues"]}
    race_names = {row["race_id"]: row["race_name"] for row in named_results(tables)}
    payouts = group_by(
        (row for row in race_payouts(tables) if row["payout_yen"] is not None),
        "race_id",
    )
    entrant_counts = Counter(row["race_id"] for row in dataset_rows(tables, "cards"))
    for race_id, rows in group_by(race_results(tables), "race_id").items():
        winner = next((row for row in rows if parse_place(row["finish"]) == 1), {})
        yield dict(
            race_id=race_id,
            venue_name=venue_names.get(race_id[8:10]),
            race_name=race_names.get(race_id),
            result_count=len(rows),
            winner_name=winner.get("horse_name"),
            winner_id=winner.get("horse_id"),
            winner_odds=winner.get("win_odds"),
            win_payout_yen=max(
                (
                    row["payout_yen"]
                    for row in payouts[race_id]
                    if row["bet_type"] == "単勝"
                ),
                default=None,
            ),
            top_payout_yen=max(
                (row["payout_yen"] for row in payouts[race_id]), default=None
            ),
            card_count=entrant_counts[race_id],
        )


def is_valid(body: bytes, charset: str) -> bool:
    return body.decode(charset, "ignore") == body.decode(charset, "replace")


def _get_declared_charset(body: bytes) -> str | None:
    for meta in parse(body[:2048].decode("latin-1")).all("meta"):
        content_match = re.search(
            r"charset\s*=\s*([\w-]+)", meta.attributes.get("content", ""), re.IGNORECASE
        )
        if charset := meta.attributes.get("charset") or (
            content_match and content_match[1]
        ):
            return charset.lower()
    return None


def _decode_body(body: bytes | None) -> dict:
    if not body:
        return dict(basis="empty", charset=None, damaged=False, html=None)
    charsets = ["utf-8", "euc-jp", "shift_jis"]
    candidates = [("bom", "utf-8")] if body.startswith(codecs.BOM_UTF8) else []
    candidates += [
        ("meta", charset)
        for charset in charsets
        if charset == _get_declared_charset(body)
    ]
    candidates += [
        ("guess", charset) for charset in charsets if is_valid(body, charset)
    ]
    basis, charset = (*candidates, ("fallback", "utf-8"))[0]
    body = body.removeprefix(codecs.BOM_UTF8)
    return dict(
        basis=basis,
        charset=charset,
        damaged=not is_valid(body, charset),
        html=body.decode(charset, "replace"),
    )


def decode_pages(tables: Tables) -> Rows:
    captures = deduplicate_by(tables["raw_captures"], "capture_id")
    return (
        pick(capture, "capture_id", "url") | _decode_body(capture["body"])
        for capture in captures
    )


def results_from_raw_bytes(tables: Tables) -> Rows:
    captures = [
        capture | _decode_body(capture["body"]) for capture in tables["raw_captures"]
    ]
    return (
        omit(typed_result(row), "capture_id")
        for row in pages.extract_dataset_rows(captures, "results")
    )


def _extract_raw_rows(tables: Tables, dataset: str) -> Rows:
    captures = [
        capture | _decode_body(capture["body"]) for capture in tables["raw_captures"]
    ]
    return (
        omit(row, "capture_id") for row in pages.extract_dataset_rows(captures, dataset)
    )


def payouts_from_raw_bytes(tables: Tables) -> Rows:
    return map(typed_payout, _extract_raw_rows(tables, "payouts"))


def cards_from_raw_bytes(tables: Tables) -> Rows:
    return map(_with_latest_run, _extract_raw_rows(tables, "cards"))


def _decode_with_detected_charset(body: bytes) -> str:
    for charset in (
        () if body.startswith(codecs.BOM_UTF8) else ("utf-8", "euc-jp", "shift_jis")
    ):
        with suppress(UnicodeDecodeError):
            return body.decode(charset)
    return body.decode("utf-8-sig", "replace")


def named_from_raw_bytes(tables: Tables) -> Rows:
    captures = [
        capture | {"html": _decode_with_detected_charset(capture["body"] or b"")}
        for capture in tables["raw_captures"]
    ]
    return (
        omit(row, "race_date", "capture_id")
        for row in pages.extract_dataset_rows(captures, "named")
    )


def datasets_save_and_resume(tables: Tables) -> Rows:
    for dataset in DATASET_KINDS:
        cutoff_date = "20250630" if dataset == "named" else "20250601"
        for month, rows in group_by(
            dataset_rows(tables, dataset), lambda row: row["race_date"].replace(day=1)
        ).items():
            rows_at_stop = sum(row["race_id"] < cutoff_date for row in rows)
            yield dict(
                dataset=dataset, race_month=month, rows_at_stop=rows_at_stop
            ) | omit(_count_totals(rows), "meetings")


def datasets_save(tables: Tables) -> Rows:
    return (omit(row, "rows_at_stop") for row in datasets_save_and_resume(tables))


def diff_captures(old_captures: list[dict], new_captures: list[dict]) -> Rows:
    for dataset, kind in DATASET_KINDS.items():
        cast_row = {"results": typed_result, "payouts": typed_payout}.get(dataset, dict)

        def normalize_row(row: dict) -> dict:
            run_fields = {
                (run_no, name): text
                for run_no, run in row.get("runs", {}).items()
                for name, text in run.items()
            }
            values = omit(cast_row(row), "runs", "capture_id") | run_fields
            return {
                name: value for name, value in values.items() if value not in (None, "")
            }

        old_by_race, new_by_race = (
            group_by(
                map(normalize_row, pages.extract_dataset_rows(captures, dataset)),
                "race_id",
            )
            for captures in (old_captures, new_captures)
        )
        old_capture_ids = {
            page["capture_id"] for page in get_latest_pages(old_captures, kind)
        }
        for month, month_pages in group_by(
            get_latest_pages(new_captures, kind), lambda page: page["race_id"][:6]
        ).items():
            race_pairs = [
                (
                    old_by_race.get(page["race_id"], []),
                    new_by_race.get(page["race_id"], []),
                )
                for page in month_pages
            ]
            yield dict(
                dataset=dataset,
                race_month=parse_day(f"{month}01"),
                changed_pages=sum(
                    page["capture_id"] not in old_capture_ids for page in month_pages
                ),
                rows_before=sum(len(before) for before, _ in race_pairs),
                row_count=sum(len(after) for _, after in race_pairs),
                races_added=sum(before == [] != after for before, after in race_pairs),
                races_removed=sum(
                    before != [] == after for before, after in race_pairs
                ),
                races_changed=sum(
                    [] != before != after != [] for before, after in race_pairs
                ),
            )


def datasets_update(tables: Tables) -> Rows:
    return diff_captures([], tables["race_pages"])


def datasets_catch_up(tables: Tables) -> Rows:
    captures = tables["race_pages"]
    return diff_captures(
        [row for row in captures if row["fetched_at"].date() < date(2026, 2, 9)],
        captures,
    )


def dataset_change_feed(tables: Tables) -> Rows:
    def get_week_start(capture: dict) -> date:
        return capture["fetched_at"].date() - timedelta(capture["fetched_at"].weekday())

    for dataset, kind in DATASET_KINDS.items():
        cast_row, history, parsed, snapshot = (
            {"results": typed_result, "payouts": typed_payout}.get(dataset, dict),
            [],
            {},
            {},
        )
        for week_start, captures in sorted(
            group_by(tables["race_pages"], get_week_start).items()
        ):
            history, previous_parsed, previous_snapshot, parsed = (
                history + captures,
                parsed,
                snapshot,
                {},
            )
            for page in pages.get_latest_pages(history, kind):
                rows = pages.page_rows(dataset, page["html"]) or []
                parsed[page["race_id"]] = [
                    cast_row(row | {"race_id": page["race_id"]}) for row in rows
                ]
            snapshot = {
                race_id: rows
                for race_id, rows in parsed.items()
                if parsed.get(race_id[:10] + "01")
            }
            for race_id in parsed:
                if (old_rows := previous_snapshot.get(race_id, [])) != (
                    new_rows := snapshot.get(race_id, [])
                ):
                    yield dict(
                        week_start=week_start,
                        dataset=dataset,
                        race_id=race_id,
                        change_type=(
                            "changed"
                            if old_rows and new_rows
                            else "added" if new_rows else "removed"
                        ),
                        cause=(
                            "meeting_rule"
                            if parsed[race_id] == previous_parsed.get(race_id, [])
                            else "page"
                        ),
                        old_rows=len(old_rows),
                        new_rows=len(new_rows),
                    )


def _count_totals(rows: list[dict]) -> dict:
    race_ids = {row["race_id"] for row in rows}
    return dict(
        meetings=len({race_id[:10] for race_id in race_ids}),
        races=len(race_ids),
        row_count=len(rows),
    )


def archive_full_load(tables: Tables) -> Rows:
    for dataset in DATASET_KINDS:
        for year, rows in group_by(
            dataset_rows(tables, dataset), lambda row: row["race_date"].year
        ).items():
            yield dict(dataset=dataset, race_year=year) | _count_totals(rows)


def results_backfill_resume(tables: Tables) -> Rows:
    for month, rows in group_by(
        race_results(tables), lambda row: row["race_date"].replace(day=1)
    ).items():
        yield omit(_count_totals(rows), "meetings") | dict(
            race_month=month, completed_by=1 if month.year < 2025 else 2
        )


def results_backfill(tables: Tables) -> Rows:
    return (row | {"completed_by": 1} for row in results_backfill_resume(tables))


def results_refresh_from_pages(tables: Tables) -> Rows:
    incoming = group_by(race_results(tables), "race_id")
    yield from (row | {"origin": "page"} for rows in incoming.values() for row in rows)
    for race_id, rows in group_by(
        get_latest_rows(tables["result_rows"]), "race_id"
    ).items():
        for row_no, row in enumerate([] if race_id in incoming else rows, 1):
            yield typed_result(pick(row, "race_id", *RESULT_COLUMNS)) | {
                "row_no": row_no,
                "origin": "saved",
            }


def _get_covered_meetings(request: dict) -> set[str] | None:
    """Return the meeting IDs covered by a crawl request, or None if the request is invalid."""
    start_date = parse_day(request["start_date"])
    end_date = parse_day(request["end_date"])
    if request["dataset"] not in DATASET_KINDS or not start_date or not end_date:
        return None
    codes = [
        code
        for code in ALL_VENUES
        if request["venue_codes"] is None or code in request["venue_codes"]
    ]
    return {
        f"{start_date + timedelta(n):%Y%m%d}{code}"
        for n in range((end_date - start_date).days + 1)
        for code in codes
    }


def _get_requested_rows(tables: Tables, request: dict) -> list[dict] | None:
    meeting_ids = _get_covered_meetings(request)
    if meeting_ids is None:
        return None
    return [
        row
        for row in dataset_rows(tables, request["dataset"])
        if row["race_id"][:10] in meeting_ids
    ]


def run_crawl_requests(tables: Tables) -> Rows:
    for request in tables["crawl_requests"]:
        rows = _get_requested_rows(tables, request)
        outcome = "rejected" if rows is None else "done" if rows else "no_data"
        yield pick(request, "request_id", "dataset") | {
            "outcome": outcome
        } | _count_totals(rows or [])


def _summarize_log_by_race(log: list[dict]) -> Rows:
    for race_id, rows in group_by(log, "race_id").items():
        distinct_rows = {
            tuple(omit(row, "row_no", "capture_id").values()) for row in rows
        }
        yield dict(
            race_id=race_id,
            race_name=rows[0]["race_name"] or None,
            row_count=len(rows),
            distinct_rows=len(distinct_rows),
        )


def named_results_append(tables: Tables) -> Rows:
    requests = [
        request for request in tables["crawl_requests"] if request["dataset"] == "named"
    ]
    return _summarize_log_by_race(
        [
            row
            for request in requests
            for row in _get_requested_rows(tables, request) or []
        ]
    )


def stream_named_append(tables: Tables) -> Rows:
    accepted_pages = [
        page
        for page in classify_captures(tables["race_pages"])
        if page["kind"] == "root" and page["accepted"]
    ]
    versions = group_by(accepted_pages, "race_id", "html")
    log = [
        row | {"race_id": race_id}
        for race_id, html in versions
        for row in page_rows("named", html) or []
    ]
    race_ids = {row["race_id"] for row in log}
    return (
        omit(race, "race_name")
        for race in _summarize_log_by_race(log)
        if race["race_id"][:10] + "01" in race_ids
    )


def refetch_list(tables: Tables) -> Rows:
    valid_meetings = {
        (row["dataset"], row["race_id"][:10])
        for row in page_outcomes(tables)
        if row["kept"]
    }
    page_names = {kind: name for name, kind in PAGE_KINDS.items()}
    request_counts = Counter(
        (meeting_id + race_no, page_names[DATASET_KINDS[request["dataset"]]])
        for request in tables["crawl_requests"]
        for meeting_id in _get_covered_meetings(request) or ()
        for race_no in (
            RACE_NUMBERS
            if (request["dataset"], meeting_id) in valid_meetings
            else ["01"]
        )
    )
    attempts = group_by(classify_captures(tables["race_pages"]), "url")
    for (race_id, page_name), request_count in request_counts.items():
        url = f"https://races.example/db/race/{race_id}/{page_name}"
        last_attempt = attempts[url][-1] if attempts[url] else {}
        if last_attempt.get("status") != 404 and not any(
            capture["accepted"] for capture in attempts[url]
        ):
            yield dict(
                url=url,
                race_id=race_id,
                requests=request_count,
                attempts=len(attempts[url]),
                last_status=last_attempt.get("status"),
                last_fetched_at=last_attempt.get("fetched_at"),
            )


def page_outcomes(tables: Tables) -> Rows:
    attempts = group_by(
        (page for page in classify_captures(tables["race_pages"]) if page["race_id"]),
        "kind",
        "race_id",
    )

    def classify_outcome(dataset: str, race_id: str) -> tuple[str, int]:
        captures = attempts.get((DATASET_KINDS[dataset], race_id), [])
        accepted = [capture for capture in captures if capture["accepted"]]
        if not accepted:
            return "bad_status" if captures else "missing", 0
        rows = page_rows(dataset, accepted[-1]["html"])
        return "ok" if rows else "no_table" if rows is None else "no_rows", len(
            rows or []
        )

    for meeting_id in {race_id[:10] for _, race_id in attempts}:
        for dataset in DATASET_KINDS:
            for race_no in RACE_NUMBERS:
                outcome, row_count = classify_outcome(dataset, meeting_id + race_no)
                is_included = (
                    outcome == classify_outcome(dataset, meeting_id + "01")[0] == "ok"
                )
                yield dict(
                    dataset=dataset,
                    race_id=meeting_id + race_no,
                    outcome=outcome,
                    page_rows=row_count,
                    kept=is_included,
                )


def _layout_signature(page: dict) -> str:
    root = parse(page["html"])
    if page["kind"] == "card":
        return "|".join(
            line.label
            for line in pages.parse_card_lines(root) or []
            if not line.run_class
        )
    header_rows = [
        row
        for container in root.all(None, "resulttable")[:1]
        for row in container.all("tr")[:1]
    ]
    return "|".join(header.text for row in header_rows for header in row.children("th"))


def layout_drift(tables: Tables) -> Rows:
    for kind, kind_pages in group_by(
        get_latest_pages(tables["race_pages"]), "kind"
    ).items():
        most_common_layout = _most_frequent(
            [_layout_signature(page) for page in kind_pages]
        )
        for layout, layout_pages in group_by(kind_pages, _layout_signature).items():
            race_ids = [page["race_id"] for page in layout_pages]
            yield dict(
                kind=kind,
                layout=layout,
                page_count=len(layout_pages),
                first_race_id=min(race_ids),
                last_race_id=max(race_ids),
                share=len(layout_pages) / len(kind_pages),
                is_usual=layout == most_common_layout,
            )


def named_vs_id_results(tables: Tables) -> Rows:
    sources = [
        group_by(dataset_rows(tables, dataset), "race_id")
        for dataset in ("named", "results")
    ]
    for race_id in {*sources[0], *sources[1]}:
        named_counts, result_counts = (
            Counter(
                (parse_int(row["horse_no"]), row["finish"], row["race_time"])
                for row in source[race_id]
            )
            for source in sources
        )
        match_status = "agree" if named_counts == result_counts else "differ"
        yield dict(
            race_id=race_id,
            named_count=named_counts.total(),
            result_count=result_counts.total(),
            matched=(named_counts & result_counts).total(),
            verdict=(
                "results_only"
                if not named_counts
                else "named_only" if not result_counts else match_status
            ),
        )


def result_page_amendments(tables: Tables) -> Rows:
    def index_by_horse_no(page: dict) -> dict:
        rows = [
            typed_result(row | pick(page, "race_id"))
            for row in page_rows("results", page["html"])
        ]
        return {
            row["horse_no"]: pick(row, "finish", "race_time", "win_odds", "last_3f")
            for row in reversed(rows)
        }

    accepted_pages = [
        page
        for page in classify_captures(tables["race_pages"])
        if page["kind"] == "result" and page["accepted"]
    ]
    for versions in group_by(
        (page for page in accepted_pages if page_rows("results", page["html"])), "url"
    ).values():
        for previous_page, current_page in pairwise(versions):
            before = index_by_horse_no(previous_page)
            after = index_by_horse_no(current_page)
            for horse_no in {*before, *after} - {None}:
                old = before.get(horse_no, {})
                new = after.get(horse_no, {})
                if old != new:
                    yield pick(current_page, "race_id", "capture_id") | dict(
                        horse_no=horse_no,
                        previous_capture_id=previous_page["capture_id"],
                        change_type=(
                            "added" if not old else "removed" if not new else "changed"
                        ),
                        old_finish=old.get("finish"),
                        new_finish=new.get("finish"),
                        old_race_time=old.get("race_time"),
                        new_race_time=new.get("race_time"),
                    )
