"""Tests for job options, reruns and the command-line interface."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from formbook import cli
from formbook.catalog import JOBS
from formbook.operators.elements import Find
from formbook.plans.exports.writing import month_end_snapshots
from formbook.plans.extraction.dataset_runs import (
    named_results,
    race_cards,
    race_results,
)
from formbook.plans.extraction.page_contents import ELEMENT, selected_elements
from formbook.plans.extraction.raw_pages import decode_pages, results_from_raw_bytes
from formbook.plans.loads.backfill import BackfillRun, results_backfill
from formbook.plans.loads.full_load import archive_full_load
from formbook.sources.archive import scan_page_files
from formbook.sources.tables import read_table
from tests.support.markup import card_lines, card_page, result_page, runner_row
from tests.support.rows import make_capture, make_raw_capture, result, url
from tests.support.tables import write_tables

PAGE = result_page(runner_row(1, win_odds="---"), runner_row(2))
RACES = [
    "202312310601",
    "202401050601",
    "202401050602",
    "202401050801",
    "202401050901",
    "202402030601",
]


def write_archive(folder: Path, race_ids: list[str], html: str = PAGE) -> str:
    captures = [
        make_capture(race_id, kind, html)
        for race_id in race_ids
        for kind in ("root", "result")
    ]
    return write_tables(folder, race_pages=captures).data_dir


def records(path: Path) -> list[dict]:
    with path.open(encoding="utf-8-sig", newline="") as file:
        return list(csv.DictReader(file))


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*"))


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("archive"), RACES)


def test_named_results_are_filtered_and_ordered_by_venue_list(spark, archive, tmp_path):
    named_results(
        spark,
        archive,
        start="20240105",
        end="20240105",
        venues=["08", "06"],
        output=str(tmp_path),
    )
    written = [
        (row["race_id"], row["rank"])
        for path in sorted(tmp_path.glob("named/*.csv"))
        for row in records(path)
    ]
    assert written == [
        (race_id, rank) for race_id in (RACES[3], RACES[1], RACES[2]) for rank in "12"
    ]


@pytest.mark.parametrize(
    "settings",
    [{"start": "20240230"}, {"end": "2024-01-05"}, {"start": ""}, {"venues": ["6"]}],
)
def test_invalid_settings_raise_before_any_write(spark, archive, tmp_path, settings):
    with pytest.raises(ValueError):
        named_results(spark, archive, output=str(tmp_path), **settings)
    assert list(tmp_path.iterdir()) == []


def test_yearly_run_writes_untyped_snapshot_of_complete_months(
    spark, archive, tmp_path
):
    race_results(spark, archive, start="20240101", end="20240215", output=str(tmp_path))
    assert sorted(path.name for path in tmp_path.glob("*.csv")) == [
        "results_2024.csv",
        "results_2024_temp.csv",
    ]
    assert [row["単勝オッズ"] for row in records(tmp_path / "results_2024.csv")] == [
        "",
        "2.5",
    ] * 5
    assert [
        row["単勝オッズ"] for row in records(tmp_path / "results_2024_temp.csv")
    ] == ["---", "2.5"] * 4


def test_run_numbers_determine_card_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        race_pages=[make_capture(RACES[1], "card", card_page(*card_lines()))],
    ).data_dir
    race_cards(spark, data_dir, year=2024, run_numbers=[1, 2], output=str(tmp_path))
    written = records(tmp_path / "cards_2024.csv")
    assert [(row["馬名"], row["1走前_着順"], row["2走前_着順"]) for row in written] == [
        ("アオ", "3", ""),
        ("クロ", "", ""),
    ]


def test_new_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", result_rows=[result(RACES[1], 1), result(RACES[5], 1)]
    ).data_dir
    for through, cumulative_counts in {
        "20240130": [],
        "20240228": [1],
        "20240331": [1, 2, 2],
    }.items():
        report = month_end_snapshots(
            spark, data_dir, through=through, output=str(tmp_path)
        )
        assert sorted(row.row_count for row in report.collect()) == cumulative_counts
        assert [
            len(records(path)) for path in tmp_path.glob("*.csv")
        ] == cumulative_counts[-1:]


def test_full_load_overwrites_only_selected_year_partitions(spark, archive, tmp_path):
    archive_full_load(spark, archive, output=str(tmp_path))
    files_2023 = list_data_files(tmp_path / "results/race_year=2023")
    amended_archive = write_archive(
        tmp_path / "in", RACES[:2], result_page(runner_row(1), payouts=None)
    )
    report = archive_full_load(
        spark, amended_archive, years=[2024], output=str(tmp_path)
    )
    assert list_data_files(tmp_path / "results/race_year=2023") == files_2023 != set()
    assert {
        (row.dataset, row.race_year): row.row_count for row in report.collect()
    } == {
        ("named", 2023): 2,
        ("results", 2023): 2,
        ("payouts", 2023): 1,
        ("named", 2024): 1,
        ("results", 2024): 1,
    }


def test_restarted_backfill_reprocesses_only_incomplete_months(
    spark, archive, tmp_path
):
    interrupted_run = BackfillRun(
        read_table(spark, archive, "race_pages"), str(tmp_path)
    )
    december, january, _ = interrupted_run.pending_months()
    interrupted_run.complete([december])
    committed_files = list_data_files(tmp_path / "results")
    interrupted_run.write([january])
    uncommitted_files = list_data_files(tmp_path / "results") - committed_files

    report = results_backfill(spark, archive, pages_per_step=1, output=str(tmp_path))
    assert [(row.row_count, row.completed_by) for row in sorted(report.collect())] == [
        (2, 1),
        (8, 2),
        (2, 2),
    ]
    final_files = list_data_files(tmp_path)
    assert (
        committed_files <= final_files
        and uncommitted_files
        and not uncommitted_files & final_files
    )
    results_backfill(spark, archive, output=str(tmp_path))
    assert list_data_files(tmp_path) == final_files


def test_reads_results_from_folder_of_page_files(spark, tmp_path):
    charsets = {
        "202401050601": "shift_jis",
        "202401050602": "euc-jp",
        "202401050603": "utf-8-sig",
    }
    for race_id, charset in charsets.items():
        folder = tmp_path / "db/race" / race_id
        folder.mkdir(parents=True)
        for name in ("index.html", "raceresult.html"):
            (folder / name).write_bytes(result_page(runner_row(1)).encode(charset))
    urls = {url(race_id, kind) for race_id in charsets for kind in ("root", "result")}
    assert {row.url for row in scan_page_files(spark, str(tmp_path)).collect()} == urls
    results_df = results_from_raw_bytes(
        spark, "unused", page_folder=str(tmp_path)
    ).select("race_id", "horse_name")
    assert sorted(results_df.collect()) == [(race_id, "ウマ1") for race_id in charsets]


def test_explicit_charset_overrides_declared_charset(spark, tmp_path):
    html = "<meta charset=utf-8>①競馬"
    data_dir = write_tables(
        tmp_path, raw_captures=[make_raw_capture(RACES[0], html.encode("cp932"))]
    ).data_dir
    decoded_df = decode_pages(spark, data_dir, charset="cp932").select(
        "basis", "charset", "damaged", "html"
    )
    assert decoded_df.collect() == [("explicit", "cp932", False, html)]
    with pytest.raises(LookupError):
        decode_pages(spark, data_dir, charset="no such charset")


def test_selected_elements_accepts_custom_selectors(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pages=[dict(page_id=1, html="<i>a</i><i>b</i>")]
    ).data_dir
    elements_df = selected_elements(
        spark, data_dir, {"second": Find("i").nth(2, ELEMENT)}
    )
    assert elements_df.select("selection", "match_no", "element_text").collect() == [
        ("second", 1, "b")
    ]


def test_cli_passes_options_and_saves_result(spark, archive, tmp_path):
    args = ["race_payouts", archive, "--year", "2024", "--file-per", "month"]
    cli.run(
        spark,
        cli.build_parser().parse_args(
            [*args, "--output", str(tmp_path), "--save", f"{tmp_path}/rows"]
        ),
    )
    assert pq.read_table(tmp_path / "rows").num_rows == 5
    assert len(records(tmp_path / "payouts_202402.csv")) == 1


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text("utf-8")
    assert [name for name in JOBS if f"| `{name}` |" not in jobs_doc] == []


def test_declared_windows_charset_is_used_when_enabled(spark, tmp_path):
    html = "<meta charset=Windows-31J>①競馬"
    data_dir = write_tables(
        tmp_path, raw_captures=[make_raw_capture(RACES[0], html.encode("cp932"))]
    ).data_dir
    assert decode_pages(spark, data_dir).first().basis == "fallback"
    assert decode_pages(spark, data_dir, windows_charsets=True).first()[2:] == (
        "meta",
        "cp932",
        False,
        html,
    )
