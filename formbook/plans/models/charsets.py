"""Train a charset detection model on pages that declare their charset."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.captures import deduplicate_captures
from formbook.operators.charset_model import CharsetModel, count_byte_pairs
from formbook.operators.decoding import stated_charset, valid_charsets
from formbook.operators.relational import alias_columns
from formbook.sinks.tables import append_report, write_table
from formbook.sources.archive import parse_day
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute holdout accuracy, grouped by whether a body is valid in ``none``, ``one`` or ``several`` charsets.

    The ground truth is the declared charset, falling back to the only valid one; other bodies are excluded from
    the accuracy. The row with a null ``valid_in`` is the grand total.
    """
    validity_bucket = (
        "CASE size(valid) WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'several' END"
    )
    is_correct = "guessed_charset = coalesce(declared_charset, if(size(valid) = 1, valid[0], NULL))"
    metrics = alias_columns(
        bodies="count(*)", judged="count(agrees)", accuracy="avg(int(agrees))"
    )
    return (
        predictions.where("held_out")
        .select(*alias_columns(valid_in=validity_bucket, agrees=is_correct))
        .rollup("valid_in")
        .agg(*metrics)
    )


def charset_guess_model(
    spark: SparkSession,
    data_dir: str,
    *,
    fetched_before: str = "20260209",
    output: str | None = None,
) -> DataFrame:
    """Train a byte-pair model on earlier captures that declare a charset, and predict the charset of every body.

    The model is written to ``charset_model``; pass that folder to a decoding job to use it for pages with no
    declared charset. Accuracy on the held-out captures is appended to ``reports/charset_accuracy``.
    """
    folder = resolve_output_folder(spark, output)
    body = F.col("body")
    is_before_cutoff = F.col("fetched_at") < datetime.combine(
        parse_day(fetched_before), time(), UTC
    )
    captures = (
        deduplicate_captures(read_table(spark, data_dir, "raw_captures"))
        .where(F.length(body) > 0)
        .withColumn("charset", stated_charset(body))
        .withColumn("held_out", F.isnull("charset") | ~is_before_cutoff)
    )
    write_table(
        count_byte_pairs(captures.where("NOT held_out")), f"{folder}/charset_model"
    )
    prediction = CharsetModel.load(spark, f"{folder}/charset_model").guess(body)
    output_cols = alias_columns(
        declared_charset="charset",
        held_out="held_out",
        guessed_charset="guess.charset",
        confidence="guess.confidence",
        valid=valid_charsets(body),
    )
    predictions = materialize(
        captures.withColumn("guess", prediction).select("capture_id", *output_cols)
    )
    append_report(
        compute_holdout_accuracy(predictions), f"{folder}/reports/charset_accuracy"
    )
    return predictions.drop("valid")
