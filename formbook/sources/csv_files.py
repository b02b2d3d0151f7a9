"""Read CSV files written by this library."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.operators.relational import alias_columns


def read_csv(
    spark: SparkSession, paths: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files or folders into string ``columns``, plus ``file_name``. Empty fields are null.

    Each file is read by a single task, which suits appended part files; yearly files may be too large.
    """
    return (
        spark.read.schema(", ".join(f"`{name}` string" for name in columns))
        .options(
            header=True,
            multiLine=True,
            escape='"',
            lineSep="\n",
            maxColumns=len(columns) + 1,
        )
        .csv(list(paths))
        .select(*columns, "_metadata.file_name")
    )


def read_raw_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's unparsed records as ``file_name``, zero-based ``record_no`` and ``csv_record``.

    Files of any size are read in splits. A line starts a record if an even number of quotes
    precede it. A split's starting quote parity is unknown, so its records are counted for both
    cases, and a running sum over one summary row per split determines which count applies.
    """
    lines = spark.read.text(list(paths), lineSep="\n").selectExpr(
        "_metadata.file_name",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_at",
        "value AS line",
        """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
    )
    split_window = Window.partitionBy("file_name", "split").orderBy("line_at")
    lines = lines.withColumn(
        "odd", (F.sum("quotes").over(split_window) - F.col("quotes")) % 2 == 1
    )

    file_window = Window.partitionBy("file_name").orderBy("split")
    splits = (
        lines.groupBy("file_name", "split")
        .agg(
            *alias_columns(
                quotes="sum(quotes)",
                odd_lines="count_if(odd)",
                even_lines="count_if(NOT odd)",
            )
        )
        .withColumn(
            "opens_quoted",
            (F.sum("quotes").over(file_window) - F.col("quotes")) % 2 == 1,
        )
        .withColumn("records", F.expr("if(opens_quoted, odd_lines, even_lines)"))
        .withColumn(
            "records_before", F.sum("records").over(file_window) - F.col("records")
        )
        .select("file_name", "split", "opens_quoted", "records_before")
    )
    running_record_count = F.count_if(F.col("odd") == F.col("opens_quoted")).over(
        split_window
    )
    return (
        lines.join(splits, ["file_name", "split"])
        .withColumn("record_no", F.col("records_before") + running_record_count - 1)
        .groupBy("file_name", "record_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("split", "line_at", "line"))).alias(
                "lines"
            )
        )
        .select(
            "file_name",
            "record_no",
            F.array_join("lines.line", "\n").alias("csv_record"),
        )
    )
