"""Tests for table upserts, partition overwrites, input schema validation and the shared work directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from formbook.functions.keys import race_month
from formbook.sinks.monthly import MonthlyTables
from formbook.sinks.tables import overwrite_partitions, write_table
from formbook.sources.tables import read_table
from formbook.workspace import CHECKPOINT_DIR_KEY, materialize, get_shared_folder
from tests.support.runs import get_executed_plan


def make_versions_df(spark, **versions):
    return spark.createDataFrame(
        list(versions.items()), "key string, version int"
    ).coalesce(1)


def test_merge_keeps_highest_version_per_key_across_tables(spark, tmp_path):
    store = MonthlyTables(
        spark,
        str(tmp_path),
        ["heads", "details"],
        ["key"],
        F.lit("2024-01-01"),
        ["version"],
    )
    store.merge(
        0,
        make_versions_df(spark, a=5, b=5, c=5),
        make_versions_df(spark, a=50, b=50, c=50),
    )
    store.merge(1, make_versions_df(spark, a=6, b=6), make_versions_df(spark, a=60))
    store.merge(1, make_versions_df(spark, a=9), make_versions_df(spark, a=90))
    store.merge(2, make_versions_df(spark, c=4), make_versions_df(spark, c=40))
    store.merge(
        3, make_versions_df(spark, b=1, d=1), make_versions_df(spark, b=10, d=10)
    )
    assert [dict(df.collect()) for df in store.snapshot("heads", "details")] == [
        dict(a=6, b=6, c=5, d=1),
        dict(a=60, c=50, d=10),
    ]
    assert dict(
        store.lookup(make_versions_df(spark, a=0, c=0, z=0).select("key")).collect()
    ) == dict(a=6, c=5)
    assert not any("000000000000-" in path for path in store.read().inputFiles())


def test_failed_merge_leaves_tables_unchanged(spark, tmp_path):
    store = MonthlyTables(
        spark, str(tmp_path), ["heads", "details"], ["key"], F.lit("2024-01-01")
    )
    with pytest.raises(FileNotFoundError):
        store.read()
    store.merge(0, make_versions_df(spark, a=1), make_versions_df(spark, a=1))
    with pytest.raises(PySparkException, match="disk full"):
        store.merge(
            1,
            make_versions_df(spark, a=2),
            make_versions_df(spark, a=2).where(F.raise_error("disk full").isNull()),
        )
    assert dict(store.read().collect()) == dict(a=1)
    store.merge(1, make_versions_df(spark, a=3), make_versions_df(spark, a=3))
    assert store.read().collect() == [("a", 3)]


def test_overwrite_partitions_clears_target_partitions_with_no_new_rows(
    spark, tmp_path
):
    overwrite_partitions(
        make_versions_df(spark, a=1, b=2, c=3), str(tmp_path), "version", None
    )
    assert dict(
        overwrite_partitions(
            make_versions_df(spark, d=1), str(tmp_path), "version", [1, 2]
        ).collect()
    ) == dict(d=1, c=3)


def test_write_table_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_table(make_versions_df(spark, a=1), str(tmp_path))


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).selectExpr("id AS capture_id", "'' AS url").write.parquet(
        f"{tmp_path}/race_pages.parquet"
    )
    with pytest.raises(ValueError, match="fetched_at.*html.*status"):
        read_table(spark, str(tmp_path), "race_pages")


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file://")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(cluster_session)
    cluster_session.conf[CHECKPOINT_DIR_KEY] = "hdfs:///checkpoints"
    assert get_shared_folder(cluster_session) == "hdfs:///checkpoints"


def test_batch_reads_and_rewrites_only_affected_month_partitions(spark, tmp_path):
    def get_input_partitions(df):
        return {
            Path(path).relative_to(f"file:{tmp_path}").parts[::2]
            for path in df.inputFiles()
        }

    store = MonthlyTables(spark, str(tmp_path), ["heads"], ["key"], race_month("key"))
    store.merge(
        0,
        make_versions_df(
            spark,
            **{
                "201912280601": 0,
                "202401050601": 0,
                "202401050602": 0,
                "202402030601": 0,
            },
        ),
    )
    store.merge(1, make_versions_df(spark, **{"202401050602": 1}))
    batch_id_by_month = {"2019-12-01": 0, "2024-01-01": 1, "2024-02-01": 0}
    expected_partitions = [
        (f"{batch_id:012d}", f"key_month={month}")
        for month, batch_id in batch_id_by_month.items()
    ]
    assert get_input_partitions(store.read()) == set(
        expected_partitions
    ) and "Join" not in get_executed_plan(store.read())

    matched_df = store.lookup(
        make_versions_df(
            spark, **{"201912280601": 0, "202401050601": 0, "202401050602": 0}
        ).select("key")
    )
    assert get_input_partitions(matched_df) == set(expected_partitions[:2])
    assert dict(matched_df.collect()) == {
        "201912280601": 0,
        "202401050601": 0,
        "202401050602": 1,
    }
