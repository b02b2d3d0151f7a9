"""Write Parquet tables. Each table writer returns a DataFrame that reads the stored data."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.files import Folder
from formbook.functions.keys import race_year

log = logging.getLogger(__name__)


def _scan(path: str, template_df: DataFrame) -> DataFrame:
    return (
        template_df.sparkSession.read.schema(template_df.schema)
        .parquet(path)
        .selectExpr(*template_df.columns)
    )


def rebalance_by_partition(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Unlike a repartition, this splits skewed partitions."""
    return df.hint("rebalance", *columns) if columns else df


def write_table(
    df: DataFrame, path: str, *partition_by: str, **options: str
) -> DataFrame:
    """Write a new table, passing ``options`` to the Parquet writer. Fails if ``path`` already exists."""
    rebalance_by_partition(df, *partition_by).write.options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return _scan(path, df)


def write_yearly_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new table partitioned by the year of ``race_id``."""
    return write_table(
        df.withColumn("race_year", race_year()), path, "race_year"
    ).selectExpr(*df.columns)


def overwrite_partitions(
    df: DataFrame, path: str, column: str, values: Collection | None
) -> DataFrame:
    """Overwrite the partitions in ``values`` (all if None) with ``df``, leaving the others unchanged."""
    entries = Folder(df.sparkSession, path).names()
    stale_partitions = {
        name.removeprefix(f"{column}=")
        for name in entries
        if name.startswith(f"{column}=")
    }
    if values is not None:
        stale_partitions &= set(map(str, values))
    if stale_partitions:
        stale_partitions -= {
            str(row[column]) for row in df.select(column).distinct().collect()
        }

    writer = rebalance_by_partition(df, column).write.partitionBy(column)
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)
    # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
    for value in stale_partitions:
        df.drop(column).limit(0).write.mode("overwrite").parquet(
            f"{path}/{column}={value}"
        )
    return _scan(path, df)


def append_report(df: DataFrame, path: str) -> None:
    """Append a run summary to the report table with a ``reported_at`` timestamp."""
    df.withColumn("reported_at", F.current_timestamp()).write.mode("append").parquet(
        path
    )
    log.info("reported to %s", path)
