"""Tests for loads whose rows are skewed across the archive's files."""

from pyspark.sql import functions as F

from formbook.operators.addresses import filter_by_address, with_address


def test_skewed_split_is_rebalanced_when_other_splits_have_few_matching_rows(
    spark, tmp_path
):
    spark.range(0, 16_000, numPartitions=8).write.parquet(f"{tmp_path}/ids")
    df = with_address(spark.read.parquet(f"{tmp_path}/ids"))
    filtered_df = filter_by_address(df, df.where("id < 2000 OR id % 1000 = 0"))
    partition_sizes = [
        size
        for _, size in filtered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2014 and max(partition_sizes) < 700
