"""Run streaming queries over the input tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from formbook.operators.addresses import ADDRESS, with_address
from formbook.operators.captures import filter_race_captures
from formbook.operators.relational import split_by_range
from formbook.sinks.monthly import MonthlyTables
from formbook.sources.tables import SCHEMAS, read_table, table_path
from formbook.workspace import materialize

DELIVERIES = 3
# Cap the micro-batch size so that a failure does not force a large backlog to be reprocessed in full.
MAX_BATCH_BYTES = 256 << 30
ARRIVAL_ORDER_EXPRS = {
    "race_pages": "capture_id",
    "result_rows": "unix_micros(saved_at)",
    "card_rows": "unix_micros(saved_at)",
}

StreamTransform = Callable[[DataFrame], DataFrame]


def filter_accepted_pages(kind: str) -> StreamTransform:
    """Return a transform that filters to accepted captures of one race page kind."""
    return (
        lambda captures: filter_race_captures(captures, kind)
        .where("accepted")
        .select(*captures.columns)
    )


def select_columns(*names: str) -> StreamTransform:
    """Return a transform that selects the given columns."""
    return lambda df: df.select(*names)


SELECT_FETCH_METADATA = select_columns("capture_id", "url", "fetched_at", "status")


def run_stream(
    spark: SparkSession,
    data_dir: str,
    sources: Mapping[str, StreamTransform],
    build_writer: Callable[..., DataStreamWriter],
    folder: str,
    follow: bool,
) -> None:
    """Pass ``sources`` as streams to ``build_writer`` and run the query until all available rows are processed.

    ``sources`` maps each table name to a transform that selects the rows and columns the query needs. Checkpoints
    are stored under ``folder``. Unless ``follow`` is set, the tables are replayed, copying only the selected data.
    """

    def process_available(source_dir: str) -> None:
        streams = (
            spark.readStream.schema(SCHEMAS[name]).option(
                "maxBytesPerTrigger", MAX_BATCH_BYTES
            )
            # By default, Spark skips files more than a week older than the newest file.
            .option("maxFileAge", "36500d")
            .option("recursiveFileLookup", True)
            .parquet(table_path(source_dir, name))
            .transform(with_address)
            .transform(preprocess)
            for name, preprocess in sources.items()
        )
        writer = build_writer(*streams).option(
            "checkpointLocation", f"{folder}/checkpoint"
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    if follow:
        process_available(data_dir)
        return
    landing_dir = f"{folder}/landing"
    chunks_per_table = [
        split_by_range(
            preprocess(read_table(spark, data_dir, name)),
            F.expr(ARRIVAL_ORDER_EXPRS[name]),
            DELIVERIES,
        )
        for name, preprocess in sources.items()
    ]
    for delivery in zip(*chunks_per_table):
        for name, chunk_df in zip(sources, delivery):
            chunk_df.drop(ADDRESS).write.mode("append").parquet(
                table_path(landing_dir, name)
            )
        process_available(landing_dir)


def upsert_updates(updates: DataFrame, tables: MonthlyTables) -> DataStreamWriter:
    """Return a writer that upserts each micro-batch of a streaming aggregation's updated rows into ``tables``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize even a replayed batch, or the state store would not commit that batch's version.
        tables.merge(batch_id, materialize(batch_df))

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)
