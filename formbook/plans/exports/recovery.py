"""Load CSV exports from earlier runs back into tables. Invalid records are written to ``quarantine``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import CARDS, NAMED_RESULTS, PAYOUTS, RESULTS
from formbook.datasets.past_runs import parse_wide_past_runs
from formbook.functions.keys import race_date
from formbook.functions.numbers import parse_integer
from formbook.operators.relational import alias_columns, coerce_numeric
from formbook.sinks.tables import write_table, write_yearly_table
from formbook.sources.csv_bodies import read_records
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder


def _quarantine_invalid_records(records: DataFrame, folder: str) -> DataFrame:
    """Quarantine invalid records with their raw text, source position and error, and return the valid records."""
    raw_text_if_invalid = F.when(F.isnotnull("flaw"), F.col("record"))
    materialized = materialize(
        records.withColumn("record", raw_text_if_invalid).drop("header", "fields")
    )
    invalid_records = materialized.where("flaw IS NOT NULL").select(
        "file_id", "record_no", "flaw", "record"
    )
    write_table(invalid_records, f"{folder}/quarantine")
    return materialized.where("flaw IS NULL").withColumn("race_date", race_date())


def results_csv_import(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load all exported results files, including snapshots and copies, into one typed table partitioned by year."""
    folder = resolve_output_folder(spark, output)
    valid_records = _quarantine_invalid_records(
        read_records(read_table(spark, data_dir, "export_files"), RESULTS), folder
    )
    rows = valid_records.select("file_id", "record_no", "is_snapshot", *RESULTS.headers)
    return write_yearly_table(
        coerce_numeric(rows, RESULTS.numeric), f"{folder}/{RESULTS.name}"
    )


def filter_to_preferred_file(records: DataFrame, *columns: str) -> DataFrame:
    """Keep each race's records from a single file, preferring final files over snapshots, then the latest."""
    preferred_file_agg = alias_columns(
        file_id="max_by(file_id, struct(NOT is_snapshot, written_at, file_id))"
    )
    preferred_records = records.join(
        records.groupBy("race_id").agg(*preferred_file_agg),
        ["race_id", "file_id"],
        "left_semi",
    )
    return preferred_records.selectExpr(
        "race_id", "record_no", "file_id", "is_snapshot AS from_snapshot", *columns
    )


def payouts_csv_recovery(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Recover one payouts table from final files, crash snapshots and backup copies."""
    folder = resolve_output_folder(spark, output)
    valid_records = _quarantine_invalid_records(
        read_records(read_table(spark, data_dir, "export_files"), PAYOUTS), folder
    )
    rows = filter_to_preferred_file(valid_records, "race_date", *PAYOUTS.fields)
    return write_yearly_table(
        coerce_numeric(rows, PAYOUTS.numeric), f"{folder}/{PAYOUTS.name}"
    )


def cards_csv_recovery(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Recover one cards table from files with differing schemas, each limited to the columns seen in its run.

    The written table stores each entrant's past runs as an array; the returned DataFrame has their count instead.
    """
    folder = resolve_output_folder(spark, output)
    records = read_records(read_table(spark, data_dir, "export_files"), CARDS)
    normalized = records.withColumn(
        "past_runs", parse_wide_past_runs(F.col("header"), F.col("fields"))
    )
    rows = filter_to_preferred_file(
        _quarantine_invalid_records(normalized, folder),
        "race_date",
        *CARDS.fields,
        "past_runs",
    )
    written = write_yearly_table(rows, f"{folder}/{CARDS.name}")
    return written.selectExpr("* EXCEPT (past_runs)", "size(past_runs) AS past_count")


def read_named_records(export_files: DataFrame) -> DataFrame:
    """Read the named results files, also flagging records without an integer horse number as invalid."""
    records = read_records(export_files, NAMED_RESULTS).withColumn(
        "runner_no", parse_integer("horse_no")
    )
    return records.withColumn(
        "flaw", F.coalesce("flaw", F.when(F.isnull("runner_no"), "no_horse_number"))
    )


def get_last_record_per_runner(valid_records: DataFrame) -> DataFrame:
    """Return the latest record for each runner, with counts of its total ``copies`` and distinct ``versions``."""
    value_struct = F.struct(
        *(name for name in NAMED_RESULTS.fields if name != "horse_no")
    )
    return (
        valid_records.groupBy("runner_no", *NAMED_RESULTS.headers)
        .agg(
            *alias_columns(
                copies="count(*)",
                last_seen="max(struct(written_at, file_id, record_no))",
            )
        )
        .groupBy("race_id", "runner_no")
        .agg(
            *alias_columns(
                cells=F.max_by(value_struct, "last_seen"),
                copies="sum(copies)",
                versions="count(*)",
            )
        )
        .selectExpr("race_id", "runner_no AS horse_no", "cells.*", "copies", "versions")
        .select(*NAMED_RESULTS.headers, "copies", "versions")
    )


def named_csv_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact the append-only named results files to one row per runner, removing duplicates from reruns."""
    folder = resolve_output_folder(spark, output)
    valid_records = _quarantine_invalid_records(
        read_named_records(read_table(spark, data_dir, "export_files")), folder
    )
    return write_yearly_table(
        get_last_record_per_runner(valid_records), f"{folder}/{NAMED_RESULTS.name}"
    )
