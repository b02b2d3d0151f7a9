"""Tests for the files that jobs write to their output directories, in addition to the DataFrames they return."""

from collections import Counter

import pytest

from formbook.catalog import JOBS
from formbook.datasets import RESULTS
from formbook.operators.extraction import extract, explode_typed_rows
from formbook.sources.tables import read_table
from tests.brute_force import page_jobs
from tests.brute_force.values import get_latest_rows, is_race_key, omit, deduplicate_by
from tests.support.compare import assert_same_rows, collect_dicts


def parametrize_job(name: str):
    return pytest.mark.parametrize("job", [JOBS[name]], ids=[name])


@pytest.fixture
def run(runs, job, selected_jobs):
    runs.start(selected_jobs)
    return runs[job]


def get_invalid_key_row_ids(rows: list[dict]) -> list[int]:
    return [
        row["row_id"]
        for row in deduplicate_by(rows, "row_id")
        if not is_race_key(row["race_id"])
    ]


@parametrize_job("race_results")
def test_reports_races_per_day_and_total_row_count(run):
    report = {row["race_date"]: row for row in run.stored("reports/races_per_day")}
    assert report.pop(None)["row_count"] == len(run.rows)
    race_counts = Counter(
        row["race_date"] for row in deduplicate_by(run.rows, "race_id")
    )
    assert {day: row["races"] for day, row in report.items()} == race_counts


@parametrize_job("race_manifest")
def test_reports_rejected_requests_with_reason(run):
    rejections = {
        (row["start_date"], row["end_date"], row["rejection"])
        for row in run.stored("reports/rejected_requests")
    }
    assert rejections >= {
        ("20200229", "20200301", "unknown_dataset"),
        ("20190229", "20200301", "bad_start_date"),
        ("20200301", "2020-03-01", "bad_end_date"),
    }


@parametrize_job("archive_compaction")
def test_compaction_preserves_extracted_results(spark, run, tables):
    assert (run.output / "race_pages.parquet/kind=result/race_year=2025").is_dir()
    compacted_df = read_table(spark, str(run.output), "race_pages")
    assert_same_rows(
        collect_dicts(explode_typed_rows(extract(compacted_df, RESULTS), RESULTS)),
        page_jobs.race_results(tables),
    )


@parametrize_job("results_csv_import")
def test_malformed_records_are_quarantined_verbatim(run):
    quarantined = {
        (row["record_no"], row["flaw"], row["record"])
        for row in run.stored("quarantine")
    }
    assert quarantined >= {
        (2, "wrong_field_count", " "),
        (1, "no_race_key", "no key column"),
    }


@parametrize_job("named_csv_compaction")
def test_records_without_horse_number_are_quarantined(run):
    assert (3, "no_horse_number") in {
        (row["record_no"], row["flaw"]) for row in run.stored("quarantine")
    }


@parametrize_job("cards_csv_recovery")
def test_card_recovery_preserves_past_runs(run):
    (card,) = [row for row in run.stored("cards") if row["horse_name"] == "ウマ"]
    assert [
        (past["run_no"], past["finish"], past["date"]) for past in card["past_runs"]
    ] == [(2, "3", None)]


@parametrize_job("results_validation")
def test_every_result_is_either_clean_or_quarantined(run, tables):
    passed_race_ids = {row["race_id"] for row in run.rows if row["passed"]}
    latest_rows = get_latest_rows(tables["result_rows"])
    quarantined = run.stored("quarantine")
    failed_row_ids = [
        row["row_id"] for row in latest_rows if row["race_id"] not in passed_race_ids
    ]
    assert Counter(row["row_id"] for row in run.stored("clean")) == Counter(
        row["row_id"] for row in latest_rows
    ) - Counter(failed_row_ids)
    assert Counter(row["row_id"] for row in quarantined) == Counter(
        failed_row_ids + get_invalid_key_row_ids(tables["result_rows"])
    )
    assert all(row["failed_checks"] for row in quarantined)


@parametrize_job("payouts_validation")
def test_every_payout_is_either_clean_or_quarantined(run, tables):
    verdicts = {row["row_id"]: row["verdict"] for row in run.rows}
    verdicts |= dict.fromkeys(
        get_invalid_key_row_ids(tables["payout_rows"]), "no_race_key"
    )
    output_rows = run.stored("clean") + run.stored("quarantine")
    assert sorted(
        (row["row_id"], row.get("verdict", "valid")) for row in output_rows
    ) == sorted(verdicts.items())
    assert "発売なし" in {row["payout_yen"] for row in output_rows}


@parametrize_job("results_upsert")
def test_rows_without_valid_race_key_are_quarantined(run, tables):
    assert sorted(row["row_id"] for row in run.stored("quarantine")) == sorted(
        get_invalid_key_row_ids(tables["result_rows"])
    )


@parametrize_job("results_refresh_from_pages")
def test_refresh_is_idempotent(spark, job, run, tables):
    existing = {row["race_id"] for row in get_latest_rows(tables["result_rows"])}
    incoming = {row["race_id"] for row in page_jobs.race_results(tables)}
    assert_same_rows(
        collect_dicts(job(spark, tables.data_dir, output=str(run.output))), run.rows
    )
    assert {
        (row["inserted"], row["replaced"], row["untouched"])
        for row in run.stored("reports/refreshed_races")
    } == {
        (len(incoming - existing), len(incoming & existing), len(existing - incoming)),
        (0, len(incoming), len(existing - incoming)),
    }


@parametrize_job("stream_meeting_progress")
def test_fetch_stream_input_excludes_html_column(run):
    assert "html" not in run.stored("landing/race_pages.parquet")[0]


@parametrize_job("stream_payouts_ingest")
def test_page_stream_input_is_filtered_by_page_kind(run):
    assert all(
        row["url"].endswith("raceresult.html")
        for row in run.stored("landing/race_pages.parquet")
    )


@parametrize_job("dataset_change_feed")
def test_replaying_change_feed_rebuilds_dataset(run, tables):
    rows_by_race = {
        row["race_id"]: row["rows"]
        for row in sorted(run.stored("results"), key=lambda row: row["week_start"])
    }
    replayed = [
        row | dict(race_id=key, row_no=i)
        for key, rows in rows_by_race.items()
        for i, row in enumerate(rows, 1)
    ]
    assert_same_rows(
        replayed, (omit(row, "race_date") for row in page_jobs.race_results(tables))
    )
