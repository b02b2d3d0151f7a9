"""Tests for pathological HTML pages and archives dominated by refetches. All test data is synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrame

from formbook.datasets import NAMED_RESULTS
from formbook.operators.captures import (
    get_current_pages,
    deduplicate_captures,
    filter_race_captures,
)
from formbook.operators.extraction import extract, explode_text_rows
from formbook.operators.markup import Outline
from formbook.operators.page_arrays import PageArrays
from formbook.plans.crawl.archive import page_outcomes
from formbook.sources.tables import read_table
from tests.support.markup import result_page, runner_row
from tests.support.rows import make_capture
from tests.support.runs import measure_shuffle_bytes
from tests.support.tables import write_tables

OPENER = "202401050601"
SECOND = "202401050602"
THIRD = "202401050603"
PAGE = result_page(runner_row(1), runner_row(2))
UNCLOSED_TAGS_PAGE = result_page(("<tr>" + "<td>x" * 15) * 200)


def make_archive_df(spark, base_dir, captures: list[dict]) -> DataFrame:
    return read_table(
        spark, write_tables(base_dir, race_pages=captures).data_dir, "race_pages"
    )


def inject_parser_error(
    monkeypatch: pytest.MonkeyPatch, error_type: type[Exception]
) -> None:
    def failing_outline(pages: pa.Array) -> Outline:
        if any("<blink>" in page for page in pages.to_pylist()):
            raise error_type("cannot read this")
        return Outline(pages)

    monkeypatch.setattr("formbook.operators.page_arrays.Outline", failing_outline)


def test_long_character_references_and_unclosed_cells_do_not_drop_rows(spark, tmp_path):
    char_ref_page = result_page(
        runner_row(1, margin=f"&#{'0' * 5000}65;&#{'9' * 5000};")
    )
    captures = [
        make_capture(OPENER, "root", char_ref_page),
        make_capture(SECOND, "root", UNCLOSED_TAGS_PAGE),
        make_capture(THIRD, "root", PAGE),
    ]
    rows_df = explode_text_rows(
        extract(make_archive_df(spark, tmp_path, captures), NAMED_RESULTS),
        NAMED_RESULTS,
    ).select("race_id", "row_no", "margin")
    unclosed_rows = [(SECOND, i + 1, "x" * (15 * (200 - i) - 10)) for i in range(200)]
    decoded_row = OPENER, 1, "A\N{REPLACEMENT CHARACTER}"
    assert sorted(rows_df.collect()) == [
        decoded_row,
        *unclosed_rows,
        (THIRD, 1, ""),
        (THIRD, 2, ""),
    ]


def test_tokenizer_output_size_is_proportional_to_input_for_unclosed_cells(spark):
    arrays = PageArrays()
    NAMED_RESULTS.selection.sql(arrays, "0")
    tokenized = arrays.tokenise(
        spark.createDataFrame(pa.table({"html": [UNCLOSED_TAGS_PAGE]}))
    ).toArrow()
    assert tokenized.nbytes < 20 * len(UNCLOSED_TAGS_PAGE)


def test_unparseable_page_is_reported_with_no_table_outcome(
    spark, tmp_path, monkeypatch, caplog
):
    inject_parser_error(monkeypatch, ValueError)
    captures = [
        make_capture(OPENER, "root", PAGE),
        make_capture(SECOND, "root", f"{PAGE}<blink>"),
    ]
    outcomes_df = page_outcomes(
        spark,
        write_tables(tmp_path / "in", race_pages=captures).data_dir,
        output=str(tmp_path),
    )
    fetched_df = outcomes_df.where("outcome <> 'missing'").select("race_id", "outcome")
    assert dict(fetched_df.collect()) == {OPENER: "ok", SECOND: "no_table"}
    (report,) = pq.read_table(tmp_path / "reports/unreadable_pages").to_pylist()
    assert (
        report["race_id"] == SECOND
        and "cannot read this" in report["page_error"]
        and SECOND in caplog.text
    )


def test_memory_error_fails_job_instead_of_dropping_page(spark, tmp_path, monkeypatch):
    inject_parser_error(monkeypatch, MemoryError)
    with pytest.raises(PythonException, match="MemoryError"):
        extract(
            make_archive_df(spark, tmp_path, [make_capture(OPENER, "root", "<blink>")]),
            NAMED_RESULTS,
        )


def test_shuffle_size_scales_with_current_or_duplicate_pages_not_archive_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("formbook.operators.addresses.MAX_BITMAP_BYTES", 0)
    monkeypatch.setattr("formbook.operators.relational.BROADCAST_ROWS", 0)
    rng, page_bytes = np.random.default_rng(0), 20_000
    fetches = [
        make_capture(
            [OPENER, SECOND][i % 2], "root", rng.bytes(page_bytes // 2).hex(), i
        )
        for i in range(300)
    ]
    captures_df = make_archive_df(spark, tmp_path, [*fetches, fetches[-1]])
    current_df = get_current_pages(filter_race_captures(captures_df))
    deduped_df = deduplicate_captures(captures_df)
    assert page_bytes < measure_shuffle_bytes(current_df) < 4 * page_bytes
    assert page_bytes / 2 < measure_shuffle_bytes(deduped_df) < 4 * page_bytes
    assert sorted(row.capture_id for row in current_df.collect()) == [
        fetch["capture_id"] for fetch in fetches[-2:]
    ]
    assert sorted(row.capture_id for row in deduped_df.collect()) == [
        fetch["capture_id"] for fetch in fetches
    ]
