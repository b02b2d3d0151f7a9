"""Extraction jobs for HTTP responses stored as raw bytes.

Pages are read from ``raw_captures``, or from the site mirror in ``page_folder``. Only current pages are
decoded, and each dataset is written as a table partitioned by year.
"""

from pyspark.sql import DataFrame, SparkSession

from formbook.datasets import CARDS, NAMED_RESULTS, PAYOUTS, RESULTS, Dataset
from formbook.datasets.finishing_tables import CELL_FIELDS
from formbook.datasets.past_runs import pivot_latest_runs
from formbook.operators.addresses import ADDRESS
from formbook.operators.captures import (
    get_current_pages,
    deduplicate_captures,
    filter_race_captures,
)
from formbook.operators.charset_model import CharsetModel
from formbook.operators.decoding import get_charset_aliases, decode_bodies
from formbook.operators.extraction import extract_pages, explode_typed_rows
from formbook.sinks.tables import write_yearly_table
from formbook.sources.archive import scan_page_files
from formbook.sources.tables import read_table
from formbook.workspace import resolve_output_folder


def _build_decode_options(
    spark: SparkSession,
    charset: str | None,
    windows_charsets: bool,
    charset_model: str | None,
) -> dict:
    """Convert job options to keyword arguments for ``decode_bodies``."""
    model_guess = (
        CharsetModel.load(spark, charset_model).guess if charset_model else None
    )
    return {
        "charset": charset,
        "declarable": get_charset_aliases(windows_charsets),
        "model_guess": model_guess,
    }


def decode_pages(
    spark: SparkSession,
    data_dir: str,
    *,
    charset: str | None = None,
    windows_charsets: bool = False,
    charset_model: str | None = None,
) -> DataFrame:
    """Decode every raw capture to text, recording which charset was used and why."""
    captures = read_table(spark, data_dir, "raw_captures").select(
        "capture_id", "url", "body", ADDRESS
    )
    return decode_bodies(
        deduplicate_captures(captures),
        **_build_decode_options(spark, charset, windows_charsets, charset_model),
    )


def extract_from_raw_captures(
    raw_captures: DataFrame,
    dataset: Dataset,
    output: str | None = None,
    **decode_options,
) -> DataFrame:
    """Extract a dataset's typed rows from binary captures, passing ``decode_options`` to ``decode_bodies``."""
    pages = decode_bodies(
        get_current_pages(filter_race_captures(raw_captures, dataset.kind)),
        **decode_options,
    )
    return explode_typed_rows(extract_pages(pages, dataset, output=output), dataset)


def _store(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    page_folder: str | None,
    output: str | None,
    **decode_options,
) -> DataFrame:
    raw_captures = (
        scan_page_files(spark, page_folder)
        if page_folder
        else read_table(spark, data_dir, "raw_captures")
    )
    folder = resolve_output_folder(spark, output)
    return write_yearly_table(
        extract_from_raw_captures(raw_captures, dataset, folder, **decode_options),
        f"{folder}/{dataset.name}",
    )


def results_from_raw_bytes(
    spark: SparkSession,
    data_dir: str,
    *,
    page_folder: str | None = None,
    charset: str | None = None,
    windows_charsets: bool = False,
    charset_model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract typed results from raw pages into a table partitioned by year."""
    decode_options = _build_decode_options(
        spark, charset, windows_charsets, charset_model
    )
    return _store(spark, data_dir, RESULTS, page_folder, output, **decode_options)


def payouts_from_raw_bytes(
    spark: SparkSession,
    data_dir: str,
    *,
    page_folder: str | None = None,
    charset: str | None = None,
    windows_charsets: bool = False,
    charset_model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract each winning combination and its payout from raw pages into a table partitioned by year."""
    decode_options = _build_decode_options(
        spark, charset, windows_charsets, charset_model
    )
    return _store(spark, data_dir, PAYOUTS, page_folder, output, **decode_options)


def cards_from_raw_bytes(
    spark: SparkSession,
    data_dir: str,
    *,
    page_folder: str | None = None,
    charset: str | None = None,
    windows_charsets: bool = False,
    charset_model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract card entrants and all their past runs from raw pages into a table partitioned by year.

    The table stores the runs as an array. The returned DataFrame pivots the latest run into ``prev1_`` columns;
    ``other_runs`` holds the rest as a JSON array ordered by run number, or null if there are none.
    """
    decode_options = _build_decode_options(
        spark, charset, windows_charsets, charset_model
    )
    cards = _store(spark, data_dir, CARDS, page_folder, output, **decode_options)
    return pivot_latest_runs(cards)


def named_from_raw_bytes(
    spark: SparkSession,
    data_dir: str,
    *,
    page_folder: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract finishing tables with the race's name from undecoded pages, whatever charset they declare."""
    rows = _store(spark, data_dir, NAMED_RESULTS, page_folder, output, declarable={})
    return rows.select("race_id", "race_name", "row_no", *CELL_FIELDS)
