"""Entity resolution for horses. Birth year disambiguates shared names; ambiguous matches are left unresolved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.racing import base_name, derive_birth_year, known_id
from formbook.operators.components import with_component
from formbook.operators.relational import alias_columns, salted_left_join, union_all
from formbook.operators.saved_rows import get_current_rows
from formbook.plans.exports.recovery import (
    get_last_record_per_runner,
    read_named_records,
)
from formbook.sources.tables import read_table
from formbook.workspace import materialize


def named_runner_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a horse id to each runner in the named results files if exactly one horse matches its name and birth year."""
    join_keys = alias_columns(base_name=base_name(), birth_year=derive_birth_year())
    horse_lookup = (
        get_current_rows(read_table(spark, data_dir, "result_rows"))
        .select(*join_keys, known_id("horse_id").alias("horse_id"))
        .groupBy("base_name", "birth_year")
        .agg(
            *alias_columns(
                candidates="int(count(DISTINCT horse_id))", horse_id="min(horse_id)"
            )
        )
    )
    valid_records = read_named_records(
        read_table(spark, data_dir, "export_files")
    ).where("flaw IS NULL")
    runners = get_last_record_per_runner(valid_records).select(
        "race_id", "horse_no", *join_keys
    )
    return runners.join(horse_lookup, ["base_name", "birth_year"], "left").selectExpr(
        *runners.columns,
        "zeroifnull(candidates) AS candidates",
        "if(candidates = 1, horse_id, NULL) AS horse_id",
    )


def horse_identity_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing horse ids in results and cards, matching horses across name changes.

    Rows form connected components, linked by equal ids or by equal names and birth years. An id is
    backfilled only if the component has exactly one. The graph has one node per id and per name,
    not per row, so a horse with many rows adds only one edge.
    """
    rows = materialize(
        union_all(
            get_current_rows(read_table(spark, data_dir, table)).select(
                "row_id",
                "race_id",
                *alias_columns(
                    dataset=F.lit(dataset),
                    horse_id=known_id("horse_id"),
                    name=F.concat(
                        derive_birth_year().cast("string"), F.lit(" "), base_name()
                    ),
                ),
            )
            for dataset, table in {
                "results": "result_rows",
                "cards": "card_rows",
            }.items()
        )
    )
    # Name keys contain a space and ids do not, so the two cannot collide as node ids.
    id_name_pairs = rows.groupBy("horse_id", "name").agg(
        *alias_columns(seen="count(*)", node="coalesce(horse_id, name)")
    )
    components = materialize(
        with_component(
            id_name_pairs,
            "node",
            id_name_pairs.selectExpr("horse_id AS a", "name AS b"),
        )
    )
    component_stats = components.groupBy("component").agg(
        *alias_columns(
            group_rows="sum(seen)",
            known_ids="int(count(DISTINCT horse_id))",
            only_id="min(horse_id)",
        )
    )
    name_lookup = (
        components.where("horse_id IS NULL")
        .select("name", "component")
        .join(component_stats, "component")
    )
    return salted_left_join(
        rows.where("horse_id IS NULL"), name_lookup, ["name"], spread_by="row_id"
    ).selectExpr(
        "dataset",
        "row_id",
        "race_id",
        "coalesce(group_rows, 1) AS group_rows",
        "zeroifnull(known_ids) AS known_ids",
        "if(known_ids = 1, only_id, NULL) AS repaired_id",
    )
