"""Input tables and their declared schemas. Each is stored as ``<name>.parquet`` in a shared data folder."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from formbook.datasets import CARDS, PAYOUTS, RESULTS, Dataset
from formbook.datasets.past_runs import PAST_RUN_TYPE
from formbook.operators.addresses import with_address

CAPTURE_TABLES = ("race_pages", "raw_captures")
_CAPTURE_SCHEMA = "capture_id bigint, url string, fetched_at timestamp, status int"


def _saved_rows_schema(dataset: Dataset) -> str:
    columns_ddl = ", ".join(f"{name} string" for name in dataset.headers)
    return f"row_id bigint, load_id bigint, saved_at timestamp, {columns_ddl}"


SCHEMAS = {
    "venues": "venue string, venue_name string",
    "crawl_requests": (
        "request_id bigint, requested_at timestamp, dataset string, "
        "start_date string, end_date string, venue_codes array<string>"
    ),
    "race_pages": f"{_CAPTURE_SCHEMA}, html string",
    "raw_captures": f"{_CAPTURE_SCHEMA}, body binary",
    "result_rows": _saved_rows_schema(RESULTS),
    "payout_rows": _saved_rows_schema(PAYOUTS),
    "card_rows": f"{_saved_rows_schema(CARDS)}, past_runs array<{PAST_RUN_TYPE}>",
    "export_files": "file_id bigint, dataset string, file_path string, written_at timestamp, body binary",
    "odds_boards": (
        "board_id bigint, race_id string, bet_type string, minutes_to_off int, "
        "quotes array<struct<combination:string,odds:string>>"
    ),
    "pages": "page_id bigint, url string, html string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, folders: Sequence[str] = ()
) -> DataFrame:
    """Read a table, or only the given partition ``folders``, with its declared schema and partition columns.

    Capture tables also get an ``address`` column, so rows can be selected without shuffling page bodies.

    Raises:
        ValueError: If the files lack a declared column, which Spark would silently fill with nulls.
    """
    root = table_path(data_dir, name)
    reader = spark.read.schema(SCHEMAS[name])
    paths = [f"{root}/{folder}" for folder in folders] or [root]
    df = (reader.option("basePath", root) if folders else reader).parquet(*paths)
    _require_columns(
        spark, paths[0], frozenset(StructType.fromDDL(SCHEMAS[name]).names)
    )
    return with_address(df) if name in CAPTURE_TABLES else df


@cache
def _require_columns(spark: SparkSession, path: str, declared: frozenset[str]) -> None:
    """Check that the declared columns exist. Cached per session and path, as it costs a file listing and a Spark job."""
    if missing := declared - set(spark.read.parquet(path).columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
