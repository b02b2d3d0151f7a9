"""Tests for byte-exact CSV output and round-trip reads."""

import csv
import io
from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from formbook.sinks.csv import append_csv, export_csv, export_snapshot
from formbook.sources.csv_bodies import split_fields, split_records
from formbook.sources.csv_files import read_csv, read_raw_records

HEADERS = {"race_id": "レースID", "race_date": "開催日", "note": "注", "odds": "倍率"}
SCHEMA = "race_id string, race_date date, note string, odds double"
ROWS = [
    ("202402100101", date(2024, 2, 10), 'say "a", b', 1e7),
    ("202401310101", date(2024, 1, 31), " padded　", 57.0),
    ("202401310102", date(2024, 1, 31), "", None),
    ("202312310101", date(2023, 12, 31), "two\r\nlines", 0.1),
]


def read_files(folder: Path) -> dict[str, str]:
    return {
        path.name: path.read_bytes().decode()
        for path in folder.iterdir()
        if not path.name.startswith(".")
    }


def test_export_writes_one_sorted_file_per_year(spark, tmp_path):
    paths = export_csv(
        spark.createDataFrame(ROWS, SCHEMA), str(tmp_path), "x", HEADERS, "note"
    )
    assert paths == [f"{tmp_path}/x_2023.csv", f"{tmp_path}/x_2024.csv"]
    assert read_files(tmp_path) == {
        "x_2023.csv": '\ufeffレースID,開催日,注,倍率\n202312310101,20231231,"two\r\nlines",0.1\n',
        "x_2024.csv": "\ufeffレースID,開催日,注,倍率\n202401310101,20240131, padded　,57.0\n202401310102,20240131,,\n"
        '202402100101,20240210,"say ""a"", b",10000000.0\n',
    }


def test_rerun_overwrites_only_years_present_in_input(spark, tmp_path):
    for rows in (ROWS, ROWS[2:3], []):
        export_csv(
            spark.createDataFrame(rows, SCHEMA), str(tmp_path), "x", HEADERS, "note"
        )
    exported_df = read_csv(spark, [str(tmp_path)], list(HEADERS)).select(
        "file_name", "race_id"
    )
    assert sorted(exported_df.collect()) == [
        ("x_2023.csv", "202312310101"),
        ("x_2024.csv", "202401310102"),
    ]


@pytest.mark.parametrize(
    ("through", "months"),
    [(date(2024, 1, 30), ["202312"]), (date(2024, 1, 31), ["202312", "202401"])],
)
def test_snapshot_includes_only_complete_months(spark, tmp_path, through, months):
    export_snapshot(
        spark.createDataFrame(ROWS, SCHEMA),
        str(tmp_path),
        "x",
        HEADERS,
        "note",
        through,
        file_per="month",
    )
    assert sorted(read_files(tmp_path)) == [f"x_{month}_temp.csv" for month in months]


def test_appending_twice_duplicates_rows_and_preserves_existing_files(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    append_csv(df, str(tmp_path), HEADERS, ["race_id"])
    existing_files = read_files(tmp_path)
    append_csv(df, str(tmp_path), HEADERS, ["race_id"])
    assert existing_files.items() <= read_files(tmp_path).items()
    assert all(
        text.count("\ufeffレースID") == 1
        for name, text in read_files(tmp_path).items()
        if name.endswith(".csv")
    )
    assert read_csv(spark, [str(tmp_path)], list(HEADERS)).count() == 2 * len(ROWS)


def test_special_characters_round_trip_in_all_readers_across_splits(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr("formbook.sinks.csv.RECORDS_PER_BLOCK", 7)
    rng = Random(5)
    notes = [
        "".join(rng.choices('"\n\n\r, \\a馬', k=rng.randint(1, 12))) for _ in range(300)
    ]
    df = spark.createDataFrame(
        [("202401010101", note, i) for i, note in enumerate(notes)],
        "race_id string, note string, at int",
    )
    paths = export_csv(df, str(tmp_path), "x", {"race_id": "id", "note": "note"}, "at")
    assert [
        row.note for row in read_csv(spark, paths, ["race_id", "note"]).collect()
    ] == notes

    configure("spark.sql.files.maxPartitionBytes", 300)
    records = sorted(
        read_raw_records(spark, paths)
        .select("record_no", split_fields(F.col("csv_record")))
        .collect()
    )
    assert records == list(
        enumerate([["id", "note"], *(["202401010101", note] for note in notes)])
    )


def test_splitting_matches_stdlib_csv_reader_on_random_text(spark):
    rng = Random(6)
    texts = [
        "".join(rng.choices('"",,\n\r a', k=rng.randint(0, 14))) for _ in range(2000)
    ]
    split_col = F.transform(split_records(F.col("text")), split_fields)
    actual = [
        row[0]
        for row in spark.createDataFrame([(text,) for text in texts], "text string")
        .select(split_col)
        .collect()
    ]
    readers = (csv.reader(io.StringIO(text, newline="")) for text in texts)
    assert actual == [
        [[field or None for field in record] for record in reader if record]
        for reader in readers
    ]
