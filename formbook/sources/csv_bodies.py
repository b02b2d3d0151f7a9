"""Parse CSV files stored in a binary column, numbering and validating every record.

Spark's CSV reader supports neither a column of whole files nor a different header per file, so
records and fields are extracted with the built-in regular expression functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.datasets import Dataset
from formbook.functions.keys import is_race_key
from formbook.functions.text import blank_to_null
from formbook.operators.decoding import decode_utf8
from formbook.sinks.csv import SNAPSHOT_SUFFIX

# A file's records are distributed across partitions in consecutive chunks of this size.
RECORDS_PER_CHUNK = 128
# A field is quoted only if it starts with a quote. The closing quote may be missing in a truncated file.
_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^,\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def split_records(text: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping blank lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them. Empty fields become null."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, f"^{_QUOTED_PATTERN}", 1), F.lit('""'), F.lit('"')
        )
        trailing_text = F.regexp_replace(field, f"^{_QUOTED_PATTERN}", "")
        return F.when(
            field.startswith('"'), F.concat(unescaped, trailing_text)
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    fields = F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )
    return F.transform(fields, blank_to_null)


def read_records(export_files: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per record in a dataset's files, with the dataset's columns as strings.

    Columns are matched by header name, and missing columns are null. ``record_no`` starts at 1 after
    the header. ``flaw`` holds the validation error, or null for a valid record. The file's
    ``header``, the raw ``record`` and its ``fields`` are also included for callers that need them.

    Each file's records are spread across tasks. Materialize the result before filtering on its fields, or
    predicate pushdown will move field parsing back into the single task that reads the file.
    """
    files = export_files.where(F.col("dataset") == dataset.name).select(
        "file_id",
        "written_at",
        F.col("file_path").endswith(SNAPSHOT_SUFFIX).alias("is_snapshot"),
        split_records(decode_utf8(F.col("body"))).alias("records"),
    )
    columns = ["race_id", *dataset.fields]
    expected_headers = F.lit([dataset.headers[name] for name in columns])
    num_partitions = int(
        export_files.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    records = (
        files.withColumn("header", split_fields(F.get("records", 0)))
        .withColumn(
            "found",
            F.transform(
                expected_headers, lambda name: F.array_position("header", name)
            ),
        )
        .selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (record_no, record)"
        )
        .where("record_no > 0")
        .repartition(
            num_partitions, "file_id", F.expr(f"record_no DIV {RECORDS_PER_CHUNK}")
        )
        .withColumn("fields", split_fields(F.col("record")))
        .selectExpr(
            "* EXCEPT (found)",
            *(
                f"get(fields, int(found[{i}]) - 1) AS {name}"
                for i, name in enumerate(columns)
            ),
        )
    )
    return records.withColumn(
        "flaw",
        F.when(F.size("fields") != F.size("header"), "wrong_field_count").when(
            F.isnull("race_id") | ~is_race_key(), "no_race_key"
        ),
    )
