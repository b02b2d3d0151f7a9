"""Tests for stopping and resuming a multi-year ``datasets_save`` run. All test data is synthetic."""

from functools import partial

from formbook.plans.loads.saving_run import datasets_save
from tests.support.markup import result_page, runner_row
from tests.support.rows import make_capture
from tests.support.tables import write_tables


def test_batches_multiple_years_per_checkpoint_before_and_after_resume(spark, tmp_path):
    race_ids = [
        f"{year}{month}100601" for year in range(2018, 2025) for month in ("05", "06")
    ]
    captures = [
        make_capture(race_id, "result", result_page(runner_row(1)))
        for race_id in race_ids
    ]
    data_dir = write_tables(tmp_path / "in", race_pages=captures).data_dir
    output = tmp_path / "out"
    save = partial(
        datasets_save, spark, data_dir, datasets=["payouts"], output=str(output)
    )

    def read_saved_race_ids() -> dict[str, list[str]]:
        files = output.glob("*.csv")
        return {
            path.stem: [line[:12] for line in path.read_text("utf-8").splitlines()[1:]]
            for path in files
        }

    def get_expected_race_ids(end_year: int) -> dict[str, list[str]]:
        return {
            f"payouts_{year}": [key for key in race_ids if key.startswith(str(year))]
            for year in range(2018, end_year)
        }

    snapshot = {"payouts_2022_temp": ["202205100601"]}
    save(end="20220629")
    assert read_saved_race_ids() == get_expected_race_ids(2022) | snapshot
    original_mtime_ns = (output / "payouts_2021.csv").stat().st_mtime_ns
    save()
    assert read_saved_race_ids() == get_expected_race_ids(2025) | snapshot
    assert (output / "payouts_2021.csv").stat().st_mtime_ns == original_mtime_ns
    assert len(list(output.glob("progress/pages/0*"))) == 3
