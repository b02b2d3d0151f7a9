"""Tests for incremental dataset updates after the archive has grown. All pages are synthetic."""

import json
from functools import partial
from pathlib import Path
from shutil import copytree
from types import SimpleNamespace

import pytest

from formbook.files import Folder
from formbook.plans.extraction.dataset_runs import race_cards
from formbook.plans.loads import saving_run
from formbook.plans.loads.backfill import results_backfill
from formbook.plans.loads.catch_up import datasets_update
from formbook.plans.loads.saving_run import datasets_save
from formbook.session import run_concurrently
from tests.brute_force.page_jobs import diff_captures
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.markup import card_lines, card_page, result_page, runner_row
from tests.support.rows import make_capture
from tests.support.tables import write_tables

PAGE = result_page(runner_row(1), runner_row(2))
CARD = card_page(*card_lines())
RACES = [
    "202105010601",
    "202205070601",
    "202305060601",
    "202305060602",
    "202401060601",
    "202402030601",
]
INITIAL_CAPTURES = [
    *(
        make_capture(race_id, kind, PAGE)
        for race_id in RACES
        for kind in ("root", "result")
    ),
    *(make_capture(race_id, "card", CARD) for race_id in RACES),
    make_capture("202306030602", "result", PAGE),
]
# Covers an invalid first race that removes its year's only meeting, an amended result, a late-arriving first race with
# an old fetch time, a card with a new run number, a refetch with identical content, and a new month in a finalized year.
CHANGED_CAPTURES = [
    *(
        make_capture(RACES[1], kind, "closed for maintenance", at=9)
        for kind in ("root", "result")
    ),
    make_capture(
        RACES[3],
        "result",
        result_page(runner_row(1), runner_row(2, finish="失格")),
        at=9,
    ),
    make_capture("202306030601", "result", PAGE, at=-1e6),
    make_capture(RACES[4], "card", CARD.replace("zensou1", "zensou7"), at=9),
    make_capture(RACES[5], "root", PAGE, at=9),
    make_capture("202411020601", "result", PAGE),
]
NO_OP_CAPTURES = [
    make_capture(RACES[0], "result", "superseded", at=-9),
    make_capture(RACES[0], "card", "", 9, status=503),
]
UPDATED_CAPTURES = [
    *NO_OP_CAPTURES,
    *CHANGED_CAPTURES,
    *INITIAL_CAPTURES,
    INITIAL_CAPTURES[0],
]


def read_nonempty_files(folder: Path) -> dict[str, bytes]:
    files = {path.name: path.read_bytes() for path in folder.rglob("*.csv")}
    return {name: body for name, body in files.items() if body.count(b"\n") > 1}


def read_finalized_files(folder: Path) -> dict[str, bytes]:
    return {
        name: body
        for name, body in read_nonempty_files(folder).items()
        if not name.endswith("_temp.csv")
    }


def get_file_mtimes(folder: Path) -> set[tuple[str, int]]:
    return {
        (path.name, path.stat().st_mtime_ns)
        for path in folder.rglob("[!.]*")
        if path.is_file()
    }


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory):
    """Load the initial archive, update twice from the newer one, and record which pages are parsed and files written."""
    folder = tmp_path_factory.mktemp("catch_up")
    initial_archive = write_tables(
        folder / "earlier", race_pages=INITIAL_CAPTURES
    ).data_dir
    updated_archive = write_tables(
        folder / "later", race_pages=UPDATED_CAPTURES
    ).data_dir
    incremental_dir = folder / "kept"
    full_load_dir = folder / "fresh"
    cards_dir = folder / "cards"
    run_concurrently(
        spark,
        lambda: datasets_save(spark, initial_archive, output=str(incremental_dir)),
        lambda: datasets_save(
            spark, updated_archive, pages_per_step=6, output=str(full_load_dir)
        ),
        lambda: race_cards(spark, updated_archive, output=str(cards_dir)),
    )
    original_parse = saving_run.parse_pages
    parsed_ids = []
    mtimes = [get_file_mtimes(incremental_dir)]

    def spy_parse_pages(pages, *datasets, **options):
        parsed_ids.extend(
            row.capture_id for row in pages.select("capture_id").collect()
        )
        return original_parse(pages, *datasets, **options)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(saving_run, "parse_pages", spy_parse_pages)
        report = collect_dicts(
            datasets_update(spark, updated_archive, output=str(incremental_dir))
        )
        mtimes.append(get_file_mtimes(incremental_dir))
        datasets_save(spark, updated_archive, output=str(incremental_dir))
        datasets_save(
            spark, initial_archive, end="20230505", output=str(incremental_dir)
        )
    return SimpleNamespace(
        kept=incremental_dir,
        fresh=full_load_dir,
        cards=cards_dir,
        parsed=parsed_ids,
        report=report,
        states=mtimes,
    )


def test_incremental_output_matches_full_load_excluding_snapshots(story):
    assert (
        read_nonempty_files(story.kept)
        == read_finalized_files(story.fresh)
        != read_nonempty_files(story.fresh)
    )
    assert "results_2022.csv" not in read_nonempty_files(
        story.kept
    ) and "cards_2022.csv" in read_nonempty_files(story.kept)


def test_parses_only_changed_pages(story):
    assert sorted(story.parsed) == [page["capture_id"] for page in CHANGED_CAPTURES]


def test_writes_only_files_with_changed_pages(story):
    written = {
        name.removesuffix(".csv")
        for name, _ in story.states[1] - story.states[0]
        if name.endswith(".csv")
    }
    result_page_outputs = {
        f"{dataset}_{year}"
        for dataset in ("results", "payouts")
        for year in (2022, 2023, 2024)
    }
    assert written == result_page_outputs | {
        "cards_2024",
        "named_202205",
        "named_202402",
    }


def test_rerun_is_no_op_even_on_older_archive(story):
    assert get_file_mtimes(story.kept) == story.states[1]


def test_report_counts_added_removed_and_changed_races(story):
    assert_same_rows(story.report, diff_captures(INITIAL_CAPTURES, UPDATED_CAPTURES))
    assert [
        sum(row[f"races_{change}"] for row in story.report)
        for change in ("added", "removed", "changed")
    ] == [6, 3, 2]


def test_ledger_records_inputs_per_month(story):
    ledger, expected = (
        json.loads((folder / "progress/ledger.json").read_text())
        for folder in (story.kept, story.fresh)
    )
    assert (
        ledger == expected
        and ledger["handled_through"] == "2024-12-31"
        and ledger["months"]["2023-06 result"]["pages"] == 2
    )


def test_all_jobs_derive_card_run_numbers_per_year(story):
    written = read_finalized_files(story.cards)
    assert written.items() <= read_nonempty_files(story.kept).items()
    assert [name for name, body in written.items() if "7走前".encode() in body] == [
        "cards_2024.csv"
    ]


def test_open_year_is_finalized_without_new_pages(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", race_pages=[make_capture(RACES[0], "result", PAGE)]
    ).data_dir
    for end, suffixes in {
        "20210530": [],
        "20210531": ["_temp.csv"],
        None: [".csv", "_temp.csv"],
    }.items():
        datasets_save(
            spark, data_dir, datasets=["payouts"], end=end, output=f"{tmp_path}/out"
        )
        assert sorted(read_nonempty_files(tmp_path)) == [
            f"payouts_2021{suffix}" for suffix in suffixes
        ]


def test_snapshot_is_truncated_when_year_ends_without_records(spark, tmp_path):
    save = partial(datasets_save, spark, datasets=["payouts"], output=f"{tmp_path}/out")
    initial_tables = write_tables(
        tmp_path / "earlier", race_pages=[make_capture(RACES[1], "result", PAGE)]
    )
    assert save(initial_tables.data_dir, end="20220601").count() == 1
    assert save(
        write_tables(tmp_path / "later", race_pages=CHANGED_CAPTURES[:2]).data_dir
    ).isEmpty()


def test_update_recovers_from_failure_at_any_rename(spark, tmp_path, monkeypatch):
    pages = [
        make_capture(race_id, kind, PAGE)
        for race_id in RACES[2:4]
        for kind in ("root", "result")
    ]
    amended = [
        make_capture(RACES[3], kind, result_page(runner_row(7)), at=9)
        for kind in ("root", "result")
    ]
    updated_archive = write_tables(
        tmp_path / "later", race_pages=pages + amended
    ).data_dir
    save = partial(datasets_save, spark, datasets=["named", "results"])
    save(
        write_tables(tmp_path / "earlier", race_pages=pages).data_dir,
        output=f"{tmp_path}/before",
    )
    targets = ["000000000001", "named_202305.csv", "results_2023.csv", "ledger.json"]
    original_publish = Folder.publish
    failure_points = {
        str(copytree(tmp_path / "before", tmp_path / f"stop_{i}")): name
        for i, name in enumerate(targets)
    }

    def publish_or_fail(folder: Folder, names: dict[str, str]) -> None:
        if any(
            folder.path.startswith(path) and name in names.values()
            for path, name in failure_points.copy().items()
        ):
            raise OSError("power cut")
        original_publish(folder, names)

    def fail_and_resume(output: str) -> tuple[dict, dict]:
        with pytest.raises(OSError, match="power cut"):
            save(updated_archive, output=output)
        del failure_points[output]
        after_failure = read_nonempty_files(Path(output))
        save(updated_archive, output=output)
        return after_failure, read_nonempty_files(Path(output))

    monkeypatch.setattr(Folder, "publish", publish_or_fail)
    attempts = (partial(fail_and_resume, output) for output in failure_points)
    _, *outcomes = run_concurrently(
        spark, partial(save, updated_archive, output=f"{tmp_path}/fresh"), *attempts
    )
    before = read_nonempty_files(tmp_path / "before")
    expected = read_nonempty_files(tmp_path / "fresh")
    for after_failure, after_resume in outcomes:
        assert after_resume == expected != before and all(
            after_failure[name] in (before[name], expected[name]) for name in expected
        )


def test_backfill_reprocesses_changed_months_and_preserves_months_with_missing_pages(
    spark, tmp_path
):
    def run_backfill(name: str, pages: list[dict], output: str) -> dict[str, int]:
        data_dir = write_tables(tmp_path / name, race_pages=pages).data_dir
        report = results_backfill(spark, data_dir, output=str(tmp_path / output))
        return {f"{row.race_month:%Y%m}": row.completed_by for row in report.collect()}

    run_concurrently(
        spark,
        partial(run_backfill, "earlier", INITIAL_CAPTURES, "kept"),
        partial(run_backfill, "whole", UPDATED_CAPTURES, "fresh"),
    )
    table_dir = tmp_path / "kept/results"
    partition_mtimes = get_file_mtimes(table_dir / "race_month=2021-05-01")
    run_by_month = run_backfill("later", UPDATED_CAPTURES, "kept")
    assert run_by_month == {
        "202105": 1,
        "202305": 2,
        "202306": 2,
        "202401": 1,
        "202402": 1,
        "202411": 2,
    }
    assert (
        partition_mtimes
        and get_file_mtimes(table_dir / "race_month=2021-05-01") == partition_mtimes
    )
    actual, expected = (
        spark.read.parquet(str(tmp_path / name / "results")).collect()
        for name in ("kept", "fresh")
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)

    updated_mtimes = get_file_mtimes(table_dir)
    assert (
        run_backfill("thinned", [make_capture(RACES[3], "result", PAGE, at=99)], "kept")
        == run_by_month
    )
    assert get_file_mtimes(table_dir) == updated_mtimes
