"""Tests for file pruning and shuffle volume when reading the archive. All pages are synthetic."""

import re
from random import Random

import pytest

from formbook.operators.addresses import BLOCK_ROWS, filter_by_address, with_address
from formbook.operators.captures import (
    get_current_pages,
    deduplicate_captures,
    fetch_captures,
    filter_race_captures,
)
from formbook.plans.crawl.archive import archive_compaction, archive_division
from formbook.plans.extraction.dataset_runs import race_payouts
from formbook.plans.loads.full_load import archive_full_load
from formbook.plans.loads.saving_run import datasets_save
from formbook.sources.archive import RaceRange, scan_archive
from formbook.sources.tables import read_table
from tests.support.markup import result_page, runner_row
from tests.support.rows import make_capture
from tests.support.runs import get_executed_plan, measure_shuffle_bytes, watching_writes
from tests.support.tables import write_tables

PAGE = result_page(runner_row(1), runner_row(2))
RACES = ["202312310601", "202401050601", "202401050602", "202402030601"]
# Overwrites files that should be pruned, so a job fails if it reads them.
CORRUPT_PARQUET_BYTES = b"no parquet file at all"
CAPTURES = [
    *(
        make_capture(race_id, kind, PAGE)
        for race_id in RACES
        for kind in ("root", "result")
    ),
    make_capture(RACES[0], "root", PAGE, url="https://races.example/"),
]


@pytest.mark.parametrize("page_bytes", [10, 20_000])
def test_pages_are_not_shuffled_regardless_of_size_or_duplicates(
    spark, tmp_path, page_bytes
):
    race_ids = [
        f"2024010{day}06{number:02d}" for day in range(1, 10) for number in range(1, 13)
    ] * 2
    captures = [
        make_capture(race_id, "root", Random(i).randbytes(page_bytes).hex(), i)
        for i, race_id in enumerate(race_ids)
    ]
    data_dir = write_tables(
        tmp_path, race_pages=[*captures, *captures[::3], *captures[-1:] * 100]
    ).data_dir
    captures_df = filter_race_captures(read_table(spark, data_dir, "race_pages"))
    cases = [
        (get_current_pages(captures_df), captures[len(race_ids) // 2 :]),
        (deduplicate_captures(captures_df), captures),
        (
            fetch_captures(captures_df, captures_df.where("race_id LIKE '%12'")),
            captures[11::12],
        ),
    ]
    for pages_df, expected in cases:
        actual_df = pages_df.select("capture_id", "html")
        assert sorted(actual_df.collect()) == [
            (page["capture_id"], page["html"]) for page in expected
        ]
        assert measure_shuffle_bytes(actual_df) == 0


def test_filter_by_address_selects_rows_across_blocks_row_groups_and_files(
    spark, tmp_path, configure
):
    ids_df = spark.range(0, 5 * BLOCK_ROWS, numPartitions=2)
    ids_df.write.option("parquet.block.size", 100_000).parquet(f"{tmp_path}/ids")
    configure("spark.sql.files.maxPartitionBytes", 50_000)
    df = with_address(spark.read.parquet(f"{tmp_path}/ids"))
    predicate = (
        f"id % 1001 = 0 OR id % {BLOCK_ROWS // 2} IN (0, 7, 8, {BLOCK_ROWS // 2 - 1})"
    )
    assert (
        sorted(filter_by_address(df, df.where(predicate)).collect())
        == ids_df.where(predicate).collect()
    )
    high_ids_df = df.where("id > 150000")
    assert filter_by_address(high_ids_df, df.where("id IN (5, 150003)")).collect() == [
        (150003,)
    ]


def test_filter_by_address_skips_files_without_selected_rows(spark, tmp_path):
    table_dir = tmp_path / "new pages 100% 馬"
    spark.range(0, 400, numPartitions=4).write.parquet(str(table_dir))
    df = with_address(spark.read.parquet(str(table_dir)))
    selected_df = filter_by_address(df, df.where("id >= 398"))
    for path in sorted(table_dir.glob("*.parquet"))[:-1]:
        path.write_bytes(CORRUPT_PARQUET_BYTES)
    assert sorted(selected_df.collect()) == [(398,), (399,)]


def test_job_prunes_partitions_by_kind_and_month(spark, tmp_path):
    archive_division(
        spark,
        write_tables(tmp_path / "in", race_pages=CAPTURES).data_dir,
        output=str(tmp_path),
    )
    january_df = scan_archive(
        spark, str(tmp_path), RaceRange.of(start="20240103", end="20240131"), "result"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*race_month", get_executed_plan(january_df)
    )
    assert [path.split("/")[-3:-1] for path in january_df.inputFiles()] == [
        ["kind=result", "race_month=2024-01-01"]
    ]
    assert scan_archive(spark, str(tmp_path), RaceRange.of(1999)).isEmpty()

    for path in tmp_path.glob("race_pages.parquet/*/*/*.parquet"):
        if path.parts[-3:-1] != ("kind=result", "race_month=2024-01-01"):
            path.write_bytes(CORRUPT_PARQUET_BYTES)
    payouts_df = race_payouts(spark, str(tmp_path), start="20240103", end="20240131")
    assert sorted(row.race_id for row in payouts_df.collect()) == RACES[1:3]


def test_single_year_load_prunes_other_years_of_compacted_archive(spark, tmp_path):
    archive_compaction(
        spark,
        write_tables(tmp_path / "in", race_pages=CAPTURES).data_dir,
        output=str(tmp_path),
    )
    assert [
        scan_archive(spark, str(tmp_path), RaceRange.of(year)).count()
        for year in (2022, 2023, 2024)
    ] == [0, 2, 6]
    for path in tmp_path.glob("race_pages.parquet/*/race_year=2024/*.parquet"):
        path.write_bytes(CORRUPT_PARQUET_BYTES)
    report_df = archive_full_load(spark, str(tmp_path), years=[2023]).select(
        "dataset", "race_year", "row_count"
    )
    assert sorted(report_df.collect()) == [
        ("named", 2023, 2),
        ("payouts", 2023, 1),
        ("results", 2023, 2),
    ]


def test_batches_are_deduplicated_and_rerun_reads_only_affected_months(
    spark, tmp_path, configure
):
    def ingest_batch(name: str, captures: list[dict]) -> int:
        report_df = archive_division(
            spark,
            write_tables(tmp_path / name, race_pages=captures).data_dir,
            output=partitioned_dir,
        )
        return sum(row.captures for row in report_df.collect())

    partitioned_dir, plans = f"{tmp_path}/divided", []
    assert ingest_batch("first", CAPTURES[:6] * 2) == 6
    datasets_save(
        spark, partitioned_dir, datasets=["payouts"], output=f"{tmp_path}/out"
    )
    existing_files = set(tmp_path.glob("divided/**/*.parquet"))
    assert ingest_batch("second", CAPTURES[4:]) == len(CAPTURES)
    assert existing_files < set(tmp_path.glob("divided/**/*.parquet"))

    configure("spark.sql.maxMetadataStringLength", 10_000)
    with watching_writes(plans.append):
        report_df = datasets_save(
            spark, partitioned_dir, datasets=["payouts"], output=f"{tmp_path}/out"
        )
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\], .*ReadSchema: .*html", "\n".join(plans)
    )
    assert (
        re.findall(r"\d{4}-\d\d-\d\d", partition_filters)[-2:]
        == ["2024-02-01", "2024-02-29"]
        and "= result" in partition_filters
    )
    assert [row.row_count for row in sorted(report_df.collect())] == [1, 2, 1]
