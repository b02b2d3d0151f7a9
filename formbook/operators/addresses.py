"""Select wide rows from Parquet files by physical location, to avoid shuffling them.

A row's *address* is its file path and row index, which is unique even for exact duplicates. A job selects
addresses by running any aggregation on the narrow columns, then a second scan keeps only the selected rows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.operators.relational import ROW_OVERHEAD_BYTES, alias_columns, union_all
from formbook.workspace import materialize_with_metrics

ADDRESS = "address"
# Number of rows covered by one Spark bitmap.
BLOCK_ROWS = 32_768
# At one bit per stored row, this covers files totalling two billion rows.
MAX_BITMAP_BYTES = 256 << 20
# Files are hashed into this many buckets. If only a few buckets contain selected rows, files in the rest are pruned.
FILE_BUCKETS = 1 << 14
# Rows concentrated in fewer splits than there are cores are spread over more tasks, down to this many rows per task.
MIN_ROWS_PER_TASK = 64
MAX_READERS_PER_SPLIT = 4


def with_address(scan: DataFrame) -> DataFrame:
    """Add an ``address`` column to a batch or streaming Parquet scan. A union of two such scans must drop it."""
    address_fields = alias_columns(
        file="_metadata.file_path",
        split="_metadata.file_block_start",
        row="_metadata.row_index",
    )
    return scan.withColumn(ADDRESS, F.struct(*address_fields))


def _file_bucket_sql(file_col: str) -> str:
    return f"pmod(hash({file_col}), {FILE_BUCKETS})"


def filter_by_address(df: DataFrame, selected_df: DataFrame) -> DataFrame | None:
    """Keep the rows whose ``address`` is in ``selected_df`` and drop that column, without shuffling ``df``.

    The addresses are broadcast as one bitmap per file block. If they come from only a few files, most other files
    are pruned. Returns None if the bitmaps would exceed ``MAX_BITMAP_BYTES``, so the caller can fall back to a join.
    """
    block_keys = alias_columns(
        _file=f"{ADDRESS}.file", _block=f"{ADDRESS}.row DIV {BLOCK_ROWS}"
    )
    bit_offset = f"({ADDRESS}.row % {BLOCK_ROWS})"
    bitmap_aggs = alias_columns(
        _bits=f"substring(bitmap_construct_agg({bit_offset}), 1, int(max({bit_offset}) DIV 8) + 1)",
        rows="count(*)",
        splits=f"size(collect_set({ADDRESS}.split))",
        split=f"min({ADDRESS}.split)",
    )
    # Repartition first: partially aggregated bitmaps would be far larger than the few addresses a task has per block.
    bitmaps = (
        selected_df.select(ADDRESS, *block_keys)
        .repartition("_file", "_block")
        .groupBy("_file", "_block")
        .agg(*bitmap_aggs)
    )
    bitmaps = bitmaps.withColumn(
        "split_rows",
        F.expr("sum(rows / splits)").over(Window.partitionBy("_file", "split")),
    )
    size_sql = f"sum(length(_bits) + octet_length(_file) + {ROW_OVERHEAD_BYTES})"
    metric_sql = {"size": size_sql, "rows": "sum(rows)", "fullest": "max(split_rows)"}
    metric_cols = {
        name: F.expr(f"zeroifnull({sql})") for name, sql in metric_sql.items()
    }
    bitmaps, metrics = materialize_with_metrics(
        bitmaps,
        **metric_cols,
        buckets=F.expr(f"collect_set({_file_bucket_sql('_file')})"),
    )
    if metrics["size"] > MAX_BITMAP_BYTES:
        return None
    if len(metrics["buckets"]) <= FILE_BUCKETS // 4:
        df = df.where(
            f"{_file_bucket_sql(f'{ADDRESS}.file')} IN ({', '.join(map(str, metrics['buckets'] or [-1]))})"
        )
    bitmap_byte = (
        f"int(conv(hex(substring(_bits, int({bit_offset} DIV 8) + 1, 1)), 16, 10))"
    )
    return (
        _rebalance_splits(df, metrics["rows"], metrics["fullest"])
        .select("*", *block_keys)
        .join(
            F.broadcast(bitmaps.select("_file", "_block", "_bits")), ["_file", "_block"]
        )
        .where(f"bit_get({bitmap_byte}, int({bit_offset} % 8)) = 1")
        .select(df.drop(ADDRESS).columns)
    )


def _rebalance_splits(
    df: DataFrame, row_count: int, max_split_rows: float
) -> DataFrame:
    """Increase parallelism on small or skewed inputs by dividing each split's rows among several tasks.

    Spark sizes tasks by compressed bytes, which badly underestimates the cost of parsing HTML. The reader count is
    based on ``max_split_rows`` because a period's pages are mostly stored together, with a few late arrivals
    scattered over many other splits.
    """
    n_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    n_readers = min(
        round(n_tasks * max_split_rows / max(row_count, 1)), MAX_READERS_PER_SPLIT
    )
    if n_readers < 2:
        return df
    return union_all(
        df.where(f"pmod(hash({ADDRESS}.row), {n_readers}) = {reader_id}")
        for reader_id in range(n_readers)
    )
