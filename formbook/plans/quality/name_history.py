"""Track horse, jockey and trainer names as a type 2 slowly changing dimension (SCD)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.racing import base_name, known_id
from formbook.operators.relational import alias_columns
from formbook.operators.running import with_previous_row
from formbook.operators.saved_rows import get_current_rows
from formbook.operators.windows import THROUGH, Framed, with_window_aggregates
from formbook.sinks.tables import write_table
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder

ENTITY_KEY = ("entity", "entity_id")


def _extract_name_occurrences(rows: DataFrame) -> DataFrame:
    stack_args = "'horse', horse_id, horse_name, 'jockey', jockey_id, jockey, 'trainer', trainer_id, trainer"
    return (
        rows.withColumn("horse_name", base_name())
        .selectExpr(
            "race_id",
            "race_date",
            "row_id",
            f"stack(3, {stack_args}) AS (entity, entity_id, entity_name)",
        )
        .where(known_id("entity_id").isNotNull() & (F.col("entity_name") != ""))
    )


def name_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write one row per contiguous period in which a horse, jockey or trainer id had the same name.

    To handle skew, an id with many occurrences is split across tasks, even if they all fall on one day.
    """
    occurrences = _extract_name_occurrences(
        get_current_rows(read_table(spark, data_dir, "result_rows"))
    )
    order_by = ["race_id", "row_id"]
    name_changed = F.expr("int(NOT entity_name <=> previous.entity_name)")
    flagged = with_previous_row(
        occurrences, ENTITY_KEY, order_by, ["entity_name"]
    ).withColumn("renamed", name_changed)
    cumulative_changes = Framed(F.sum, F.col("renamed"), THROUGH)
    versions = materialize(
        with_window_aggregates(
            flagged.drop("previous"),
            ENTITY_KEY,
            order_by,
            version_no=cumulative_changes,
        )
        .groupBy(
            *ENTITY_KEY, *alias_columns(version_no="int(version_no)"), "entity_name"
        )
        .agg(*alias_columns(valid_from="min(race_date)", sightings="count(*)"))
    )
    next_versions = versions.select(
        *ENTITY_KEY, *alias_columns(version_no="version_no - 1", valid_to="valid_from")
    )
    history = versions.join(next_versions, [*ENTITY_KEY, "version_no"], "left").select(
        *ENTITY_KEY, "version_no", "entity_name", "valid_from", "valid_to", "sightings"
    )
    return write_table(
        history, f"{resolve_output_folder(spark, output)}/name_history", "entity"
    )
