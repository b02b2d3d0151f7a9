"""Reference implementations of the jobs that read or write CSV. Each public function is named after its job."""

import csv
import io
from collections.abc import Iterator, Mapping
from datetime import date
from operator import itemgetter

import numpy as np

from formbook.datasets import CARDS, NAMED_RESULTS, PAYOUTS, RESULTS, Dataset
from tests.brute_force import page_jobs
from tests.brute_force.values import (
    PAST_FIELDS,
    get_latest_rows,
    parse_day,
    group_by,
    identity,
    is_race_key,
    parse_id,
    pick,
    typed_payout,
    typed_result,
    parse_int,
)
from tests.support.tables import Tables

Rows = Iterator[dict]


def _read_valid_records(tables: Tables, dataset: Dataset) -> Rows:
    for file in tables["export_files"]:
        text = (
            (file["body"] or b"").decode("utf-8-sig", "replace")
            if file["dataset"] == dataset.name
            else ""
        )
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
        for record_no, record in enumerate(records[1:], 1):
            by_header = {
                header: field or None
                for header, field in reversed(list(zip(records[0], record)))
            }
            row = {
                name: by_header.get(header) for name, header in dataset.headers.items()
            }
            if len(record) == len(records[0]) and is_race_key(row["race_id"]):
                is_snapshot = file["file_path"].endswith("_temp.csv")
                metadata = dict(
                    record_no=record_no, is_snapshot=is_snapshot, by_header=by_header
                )
                yield row | metadata | pick(file, "file_id", "written_at")


def _read_preferred_file_records(tables: Tables, dataset: Dataset) -> Rows:
    for rows in group_by(_read_valid_records(tables, dataset), "race_id").values():
        preferred = max(
            rows,
            key=lambda row: (not row["is_snapshot"], row["written_at"], row["file_id"]),
        )
        yield from (
            row | {"from_snapshot": row["is_snapshot"]}
            for row in rows
            if row["file_id"] == preferred["file_id"]
        )


def results_csv_import(tables: Tables) -> Rows:
    for row in _read_valid_records(tables, RESULTS):
        yield typed_result(
            pick(row, "file_id", "record_no", "is_snapshot", *RESULTS.headers)
        )


def payouts_csv_recovery(tables: Tables) -> Rows:
    for row in _read_preferred_file_records(tables, PAYOUTS):
        yield typed_payout(
            pick(row, "file_id", "record_no", "from_snapshot", *PAYOUTS.headers)
        )


def cards_csv_recovery(tables: Tables) -> Rows:
    for row in _read_preferred_file_records(tables, CARDS):
        run_numbers = {
            header.partition("走前_")[0]
            for header, value in row["by_header"].items()
            if value and "走前_" in header
        }
        derived = dict(
            race_date=parse_day(row["race_id"][:8]), past_count=len(run_numbers)
        )
        yield pick(
            row, "file_id", "record_no", "from_snapshot", *CARDS.headers
        ) | derived


def results_from_all_sources(tables: Tables) -> Rows:
    yield from (
        row | {"source": "race_pages"} for row in page_jobs.race_results(tables)
    )
    yield from (
        row | {"source": "raw_captures"}
        for row in page_jobs.results_from_raw_bytes(tables)
    )
    untyped_sources = {
        "result_rows": get_latest_rows(tables["result_rows"]),
        "export_files": _read_preferred_file_records(tables, RESULTS),
    }
    for source, rows in untyped_sources.items():
        for race_rows in group_by(rows, "race_id").values():
            for row_no, row in enumerate(race_rows, 1):
                yield typed_result(pick(row, *RESULTS.headers)) | dict(
                    source=source, row_no=row_no
                )


def named_csv_compaction(tables: Tables) -> Rows:
    rows_by_runner = group_by(
        _read_valid_records(tables, NAMED_RESULTS),
        lambda row: (row["race_id"], parse_int(row["horse_no"])),
    )
    for (_, horse_no), rows in rows_by_runner.items():
        if horse_no is not None:
            latest = max(rows, key=itemgetter("written_at", "file_id", "record_no"))
            version_count = len(group_by(rows, *NAMED_RESULTS.headers))
            yield pick(latest, *NAMED_RESULTS.headers) | dict(
                horse_no=horse_no, copies=len(rows), versions=version_count
            )


def named_runner_ids(tables: Tables) -> Rows:
    rows_by_identity = group_by(
        (
            row
            for row in get_latest_rows(tables["result_rows"])
            if parse_id(row["horse_id"])
        ),
        identity,
    )
    for runner in named_csv_compaction(tables):
        name, birth_year = identity(runner)
        candidate_ids = (
            set()
            if None in (name, birth_year)
            else {row["horse_id"] for row in rows_by_identity[name, birth_year]}
        )
        match_fields = dict(
            candidates=len(candidate_ids),
            horse_id=min(candidate_ids) if len(candidate_ids) == 1 else None,
        )
        yield pick(runner, "race_id", "horse_no") | dict(
            base_name=name, birth_year=birth_year
        ) | match_fields


def _format_csv_record(values: list) -> str:
    def format_value(value: object) -> object:
        if isinstance(value, float):
            return np.format_float_positional(value, trim="0")
        return f"{value:%Y%m%d}" if isinstance(value, date) else value

    buffer = io.StringIO()
    csv.writer(buffer).writerow(map(format_value, values))
    return buffer.getvalue().removesuffix("\r\n")


def _build_export_records(rows: Rows, headers: Mapping[str, str]) -> Rows:
    for year, year_rows in group_by(rows, lambda row: row["race_date"].year).items():
        for record_no, row in enumerate([headers, *year_rows]):
            yield dict(
                race_year=year,
                record_no=record_no,
                csv_record=_format_csv_record([row[name] for name in headers]),
            )


def results_csv_export(tables: Tables) -> Rows:
    return _build_export_records(
        map(typed_result, get_latest_rows(tables["result_rows"])), RESULTS.headers
    )


def payouts_csv_export(tables: Tables) -> Rows:
    return _build_export_records(
        map(typed_payout, get_latest_rows(tables["payout_rows"])), PAYOUTS.headers
    )


def _flatten_card(row: dict) -> dict[str, str]:
    cells = [(header, row[name]) for name, header in CARDS.headers.items()]
    for run in row["past_runs"] or []:
        if run and run["run_no"] is not None and run["run_no"] >= 0:
            cells += [
                (f"{run['run_no']}走前_{suffix}", run[name])
                for name, suffix in PAST_FIELDS.items()
            ]
    return {header: value for header, value in cells if value is not None}


def cards_csv_export(tables: Tables) -> Rows:
    for year, rows in group_by(
        get_latest_rows(tables["card_rows"]), lambda row: int(row["race_id"][:4])
    ).items():
        cards = [_flatten_card(row) for row in rows]
        for header in {header for card in cards for header in card}:
            non_empty_count = sum(bool(card.get(header)) for card in cards)
            yield dict(
                race_year=year,
                header=header,
                records=len(cards),
                filled=non_empty_count,
            )
