"""Tests for how CSV reads and writes are distributed across Spark tasks."""

from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from formbook.datasets import PAYOUTS
from formbook.files import Folder
from formbook.operators import windows
from formbook.plans.exports.writing import cards_csv_export
from formbook.sinks.csv import export_csv
from formbook.sources.csv_bodies import read_records
from formbook.sources.tables import SCHEMAS
from tests.support.compare import assert_same_rows, collect_dicts

HEADERS = {"race_id": "race", "id": "row"}
YEARS = range(2000, 2020)


@pytest.fixture
def object_store(monkeypatch):
    """Simulate a file system that does not support file concatenation."""
    monkeypatch.setattr(Folder, "can_concatenate", lambda folder: False)


def make_multi_year_races(spark):
    return spark.range(200).withColumn(
        "race_id", F.expr(f"({YEARS.start} + id % {len(YEARS)}) || '01050601'")
    )


def test_large_file_is_parsed_by_multiple_tasks(spark):
    header = ",".join(PAYOUTS.headers.values())
    body = "\n".join(
        [header, *(f"202401050601,20240105,単勝,1,{yen}" for yen in range(10_000))]
    ).encode()
    files_df = spark.createDataFrame(
        [(1, "payouts", "payouts_2024.csv", None, body)], SCHEMAS["export_files"]
    )
    records = (
        read_records(files_df, PAYOUTS)
        .select("payout_yen", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(int(record.payout_yen) for record in records) == list(range(10_000))
    assert max(Counter(record.task for record in records).values()) < len(records) / 3


def test_export_computes_each_input_row_once(spark, tmp_path):
    row_counter = spark.sparkContext.accumulator(0)
    df = make_multi_year_races(spark)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    export_csv(df.mapInArrow(count_rows, df.schema), str(tmp_path), "x", HEADERS, "id")
    assert row_counter.value == df.count()


def test_skewed_meeting_is_numbered_by_multiple_tasks(
    spark, tmp_path, monkeypatch, configure, object_store
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    materialized_dfs = []
    original_materialize = windows.materialize
    monkeypatch.setattr(windows, "WINDOW_ROWS", 100)
    monkeypatch.setattr(
        windows,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    rows = [(f"2024010506{1 + i % 12:02d}", i % 4800) for i in range(5000)] + [
        ("202401060601", 0)
    ]
    export_csv(
        spark.createDataFrame(rows, list(HEADERS)), str(tmp_path), "x", HEADERS, "id"
    )
    records = (tmp_path / "x_2024.csv").read_text("utf-8").splitlines()[1:]
    assert records == [f"{race_id},{row}" for race_id, row in sorted(rows)]
    rows_per_task = Counter(
        row["_stretch"]
        for df in materialized_dfs
        if "_stretch" in df.columns
        for row in df.collect()
    )
    assert rows_per_task and max(rows_per_task.values()) < len(rows) / 3


def test_each_year_is_written_by_a_separate_task(
    spark, tmp_path, monkeypatch, object_store
):
    assignments = []
    original_text = DataFrameWriter.text

    def spy_write_text(writer, *args, **kwargs):
        assignments.extend(
            writer._df.select("period", F.spark_partition_id().alias("task")).collect()
        )
        original_text(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "text", spy_write_text)
    export_csv(make_multi_year_races(spark), str(tmp_path), "x", HEADERS, "id")
    assert (
        len(set(assignments))
        == len({block.task for block in assignments})
        == len(YEARS)
    )


@pytest.mark.parametrize("native_concat", [False, True])
def test_parallel_write_matches_single_task_write(
    spark, tmp_path, monkeypatch, configure, native_concat
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_race_id = "if(id % 3 = 0, '202406010601', '2024' || lpad(string(id % 12 + 1), 2, '0') || '050601')"
    df = spark.range(3000).selectExpr(
        f"{skewed_race_id} AS race_id", "id DIV 9 AS place", "'a\\n,' || -id AS id"
    )
    original_init = Folder.__init__
    original_concat = Folder.concatenate
    concat_calls = []

    def init_without_checksums(folder, *args):
        original_init(folder, *args)
        folder._fs = folder._fs.getRawFileSystem()

    with monkeypatch.context() as patch:
        if native_concat:
            patch.setattr(Folder, "__init__", init_without_checksums)
        patch.setattr("formbook.files.PARTS_AT_ONCE", 3)
        patch.setattr(
            Folder,
            "concatenate",
            lambda folder, parts: concat_calls.append(parts)
            or original_concat(folder, parts),
        )
        export_csv(df, str(tmp_path), "parts", HEADERS, "place")
    monkeypatch.setattr(Folder, "can_concatenate", lambda folder: False)
    export_csv(df, str(tmp_path), "whole", HEADERS, "place")

    assert len(concat_calls[0]) == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (tmp_path / "parts_2024.csv").read_bytes() == (
        tmp_path / "whole_2024.csv"
    ).read_bytes()
    assert sorted(path.name for path in tmp_path.glob("[!.]*")) == [
        "parts_2024.csv",
        "whole_2024.csv",
    ]


def test_concatenated_monthly_card_files_match_yearly_files(
    spark, runs, tables, tmp_path
):
    yearly_run = runs[cards_csv_export]
    report = cards_csv_export(
        spark, tables.data_dir, output=str(tmp_path), file_per="month"
    )
    assert_same_rows(collect_dicts(report), yearly_run.rows)
    yearly_paths = list(yearly_run.output.glob("*.csv"))
    assert len(list(tmp_path.glob("*.csv"))) > len(yearly_paths) > 0
    for yearly_path in yearly_paths:
        header, records = yearly_path.read_bytes().split(b"\n", 1)
        monthly_parts = [
            path.read_bytes().split(b"\n", 1)
            for path in sorted(tmp_path.glob(f"{yearly_path.stem}??.csv"))
        ]
        assert {month_header for month_header, _ in monthly_parts} == {header}
        assert b"".join(month_records for _, month_records in monthly_parts) == records
