"""Incrementally update saved datasets from new captures, and diff the output files to report the changes."""

from collections.abc import Sequence
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.keys import race_month
from formbook.operators.extraction import page_kind
from formbook.operators.relational import alias_columns, materialize_with_join_hint
from formbook.plans.loads.saving_run import IncrementalRun
from formbook.sources.archive import parse_day
from formbook.sources.csv_bodies import split_fields
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder


def compute_race_digests(records: DataFrame) -> DataFrame:
    """Aggregate the output of ``IncrementalRun.records`` into a record count and ``digest`` per dataset and race.

    Each record is hashed as its non-empty values keyed by header, so adding or dropping a column affects only
    the races that have a value in it. The result is materialized, so it stays valid after the files are rewritten.
    """
    records = materialize(records)
    fields = split_fields(F.col("csv_record"))
    headers = records.where("record_no = 0").select("file_name", fields.alias("header"))
    record_json = "to_json(array_sort(filter(arrays_zip(header, fields), cell -> cell.fields IS NOT NULL)))"
    ordered_digests = (
        "array_join(sort_array(collect_list(struct(record_no, digest))).digest, '')"
    )
    return materialize(
        records.where("record_no > 0")
        .withColumn("fields", fields)
        .join(
            materialize_with_join_hint(headers, F.octet_length(F.to_json("header"))),
            "file_name",
        )
        .select(
            "dataset",
            "record_no",
            *alias_columns(race_id="fields[0]", digest=f"sha2({record_json}, 256)"),
        )
        .groupBy("dataset", "race_id")
        .agg(*alias_columns(records="count(*)", digest=f"sha2({ordered_digests}, 256)"))
    )


def catch_up(run: IncrementalRun) -> DataFrame:
    """Run an incremental load over the full archive and return change counts per dataset and month."""
    pages_before = run.saved_pages().select(
        "capture_id", F.lit(True).alias("was_current")
    )
    digests_before = compute_race_digests(run.records()).withColumnsRenamed(
        {"records": "records_before", "digest": "digest_before"}
    )
    run.advance()

    group_keys = "dataset", race_month().alias("race_month")
    change_metrics = alias_columns(
        rows_before="sum(records_before)",
        row_count="sum(records)",
        races_added="count_if(digest_before IS NULL)",
        races_removed="count_if(digest IS NULL)",
        races_changed="count_if(digest <> digest_before)",
    )
    race_changes = (
        digests_before.join(
            compute_race_digests(run.records()), ["dataset", "race_id"], "full"
        )
        .groupBy(*group_keys)
        .agg(*change_metrics)
    )
    return (
        run.saved_pages()
        .join(pages_before, "capture_id", "left")
        .withColumn(
            "dataset", F.explode(F.lit([dataset.name for dataset in run.datasets]))
        )
        .where(F.col("kind") == page_kind())
        .groupBy(*group_keys)
        .agg(*alias_columns(changed_pages="count_if(was_current IS NULL)"))
        .join(race_changes, ["dataset", "race_month"], "left")
        .fillna(0)
    )


def datasets_update(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Update the saved datasets in ``output`` as :func:`datasets_save` does, and report the races that changed."""
    return catch_up(
        IncrementalRun(
            read_table(spark, data_dir, "race_pages"),
            datasets,
            resolve_output_folder(spark, output),
        )
    )


def datasets_catch_up(
    spark: SparkSession,
    data_dir: str,
    *,
    datasets: Sequence[str] | None = None,
    fetched_before: str = "20260209",
    output: str | None = None,
) -> DataFrame:
    """Simulate an incremental update: load captures before ``fetched_before``, then all, and report the changes.

    A third run follows and is a no-op.
    """
    archive = read_table(spark, data_dir, "race_pages")
    folder = resolve_output_folder(spark, output)
    cutoff = datetime.combine(parse_day(fetched_before), time(), UTC)
    IncrementalRun(
        archive.where(F.col("fetched_at") < cutoff), datasets, folder
    ).advance()
    changes = datasets_update(spark, data_dir, datasets=datasets, output=folder)
    IncrementalRun(archive, datasets, folder).advance()
    return changes
