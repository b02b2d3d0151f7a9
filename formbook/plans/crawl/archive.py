"""Compact and partition the page archive, and report extraction outcomes per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.datasets import COUNTED_DATASETS, DATASETS
from formbook.files import list_existing_paths
from formbook.functions.keys import meeting_id, race_month, race_year
from formbook.operators.captures import (
    fetch_captures,
    label_captures,
    page_digest,
    filter_race_captures,
)
from formbook.operators.extraction import (
    page_kind,
    parse_current_pages,
    count_rows_per_page,
)
from formbook.operators.meetings import meeting_is_open, expand_to_races
from formbook.operators.relational import alias_columns
from formbook.sinks.tables import rebalance_by_partition, write_table
from formbook.sources.tables import SCHEMAS, read_table, table_path
from formbook.workspace import materialize, resolve_output_folder


def archive_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the archive to one capture per URL: the latest accepted one, or else the latest failure.

    Writes ``<output>/race_pages.parquet``, partitioned by kind and year, so ``output`` can be used
    as the data directory of the extraction jobs.
    """
    captures = label_captures(read_table(spark, data_dir, "race_pages"))
    url_summary = materialize(
        captures.groupBy("url").agg(
            *alias_columns(
                capture_id="max_by(capture_id, struct(accepted, fetched_at, capture_id))",
                captures="count(DISTINCT capture_id)",
                versions=F.count_distinct(
                    F.when(F.expr("accepted AND html IS NOT NULL"), page_digest())
                ),
            )
        )
    )
    deduplicated = fetch_captures(captures, url_summary).select(
        "*", *alias_columns(html_bytes="bigint(octet_length(html))")
    )
    path = f"{resolve_output_folder(spark, output)}/race_pages.parquet"
    written = write_table(
        deduplicated.withColumn("race_year", race_year()), path, "kind", "race_year"
    )
    metadata = written.select(
        "url",
        "kind",
        "race_id",
        "capture_id",
        "fetched_at",
        "status",
        "accepted",
        "html_bytes",
    )
    return metadata.join(url_summary.drop("capture_id"), "url")


def archive_division(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Partition all captures by kind and race month, and return counts for each partition.

    Writes ``<output>/race_pages.parquet``. Jobs that use ``output`` as their data directory read only the partitions
    they need. The write is incremental: it appends missing captures and never modifies existing files, so run it
    after each new batch or to resume an interrupted run. Non-race URLs have kind ``other`` and a null month.
    """
    path = table_path(resolve_output_folder(spark, output), "race_pages")
    captures = label_captures(read_table(spark, data_dir, "race_pages")).withColumn(
        "race_month", race_month()
    )
    partition_cols = ["kind", "race_month"]

    def read_partitioned_archive() -> DataFrame:
        schema = f"{SCHEMAS['race_pages']}, kind string, race_month date"
        return spark.read.schema(schema).parquet(*list_existing_paths(spark, path))

    existing = read_partitioned_archive()
    new_ids = (
        captures.select("capture_id")
        .distinct()
        .join(existing, "capture_id", "left_anti")
    )
    new_captures = rebalance_by_partition(
        fetch_captures(captures, new_ids).select(existing.columns), *partition_cols
    )
    # Sorting by URL co-locates the versions of a page and lets date-range scans skip the rest of the month.
    new_captures.sortWithinPartitions(*partition_cols, "url").write.mode(
        "append"
    ).partitionBy(*partition_cols).parquet(path)
    aggregates = alias_columns(
        captures="count(*)",
        urls="count(DISTINCT url)",
        last_fetched_at="max(fetched_at)",
    )
    return read_partitioned_archive().groupBy(*partition_cols).agg(*aggregates)


def page_outcomes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report the extraction outcome per dataset and race, for every meeting with at least one fetch attempt.

    A race is ``kept`` only if both its own page and race 01 of its meeting are ``ok``. Unparseable
    pages count as ``no_table``, with the error recorded in ``reports/unreadable_pages``.
    """
    archive = read_table(spark, data_dir, "race_pages")
    row_counts = count_rows_per_page(
        parse_current_pages(archive, *COUNTED_DATASETS, output=output),
        *COUNTED_DATASETS,
    )
    attempted = (
        filter_race_captures(archive)
        .groupBy("kind", "race_id")
        .agg(*alias_columns(fetched="bool_or(accepted)"))
    )
    outcome = (
        F.when(F.isnull("fetched"), "missing")
        .when(~F.col("fetched"), "bad_status")
        .when(F.isnull("page_rows"), "no_table")
        .when(F.col("page_rows") == 0, "no_rows")
        .otherwise("ok")
    )
    is_ok = F.col("outcome") == "ok"
    return (
        expand_to_races(attempted.select(meeting_id().alias("meeting_id")).distinct())
        .withColumn("dataset", F.explode(F.lit(list(DATASETS))))
        .withColumn("kind", page_kind())
        .join(attempted, ["kind", "race_id"], "left")
        .join(row_counts, ["dataset", "race_id"], "left")
        .select(
            "dataset",
            "race_id",
            *alias_columns(outcome=outcome, page_rows="zeroifnull(page_rows)"),
        )
        .withColumn("kept", is_ok & meeting_is_open(is_ok, "dataset"))
    )
