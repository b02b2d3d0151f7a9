"""Tests for recovering loads that are interrupted mid-step, and for splitting skewed input into batches."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from formbook.files import Folder
from formbook.operators.relational import split_by_range
from formbook.plans.loads.backfill import results_backfill
from formbook.plans.loads.ledger import Ledger
from formbook.plans.loads.saving_run import datasets_save
from tests.support.markup import result_page, runner_row
from tests.support.rows import make_capture
from tests.support.tables import write_tables

RACES = ["202312310601", "202401050601", "202402030601", "202402240601"]


def write_archive(base_dir: Path, race_ids: list[str]) -> str:
    page = result_page(runner_row(1, win_odds="---"), runner_row(2))
    captures = [
        make_capture(race_id, kind, page)
        for race_id in race_ids
        for kind in ("root", "result")
    ]
    return write_tables(base_dir, race_pages=captures).data_dir


def inject_marker_failure(monkeypatch: pytest.MonkeyPatch, marker_prefix: str) -> None:
    original_create_marker = Folder.create_marker

    def failing_create_marker(folder: Folder, name: str) -> None:
        if name.startswith(marker_prefix):
            monkeypatch.undo()
            raise OSError("power cut")
        original_create_marker(folder, name)

    monkeypatch.setattr(Folder, "create_marker", failing_create_marker)


def test_backfill_interrupted_mid_step_preserves_completed_months(
    spark, tmp_path, monkeypatch
):
    data_dir = write_archive(tmp_path / "in", RACES)
    inject_marker_failure(monkeypatch, "completed_months/2024-01")
    with pytest.raises(OSError, match="power cut"):
        results_backfill(spark, data_dir, dataset="payouts", output=str(tmp_path))
    completed_files = set(tmp_path.glob("payouts/race_month=2023-12-01/part-*"))

    report_df = results_backfill(
        spark, data_dir, dataset="payouts", output=str(tmp_path)
    )
    assert [
        (row.row_count, row.completed_by) for row in sorted(report_df.collect())
    ] == [(1, 1), (1, 2), (2, 2)]
    assert completed_files and all(path.exists() for path in completed_files)
    assert pq.read_table(tmp_path / "payouts")["payout_yen"].to_pylist() == [150] * 4


def test_interrupted_datasets_save_resumes_from_checkpoint(
    spark, tmp_path, monkeypatch
):
    options = dict(datasets=["named", "results"], output=str(tmp_path))
    original_record = Ledger.record

    def failing_record(ledger: Ledger, months: list, handled_through: date) -> None:
        if handled_through.year == 2024:
            monkeypatch.undo()
            raise OSError("power cut")
        original_record(ledger, months, handled_through)

    monkeypatch.setattr(Ledger, "record", failing_record)
    with pytest.raises(OSError, match="power cut"):
        data_dir = write_archive(tmp_path / "in", [RACES[0], *RACES])
        datasets_save(spark, data_dir, end="20240210", **options)
    original_stat = (tmp_path / "results_2023.csv").stat()
    assert (tmp_path / "results_2024_temp.csv").read_text("utf-8").count("---") == 1

    # The new archive omits the races already saved, so they can only come from the checkpoint.
    report_df = datasets_save(
        spark, write_archive(tmp_path / "rest", RACES[3:]), **options
    )
    assert [row.row_count for row in sorted(report_df.collect())] == [2, 2, 4] * 2
    assert (
        tmp_path / "results_2023.csv"
    ).stat().st_mtime_ns == original_stat.st_mtime_ns
    assert "---" not in (tmp_path / "results_2024.csv").read_text("utf-8")
    with pytest.raises(ValueError, match="holds a run of"):
        datasets_save(spark, data_dir, output=str(tmp_path))


def test_split_by_range_has_no_empty_splits_when_last_key_is_skewed(spark):
    skewed_df = spark.range(1000).select(F.least("id", F.lit(2)).alias("position"))
    assert [
        split_df.count() for split_df in split_by_range(skewed_df, F.col("position"), 3)
    ] == [1, 1, 998]
