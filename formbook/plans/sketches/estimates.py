"""Approximate distinct counts, quantiles and heavy hitters, using a fixed-size sketch per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.keys import extract_year, extract_venue_code
from formbook.functions.times import utc_week_start
from formbook.operators.relational import alias_columns, with_subtotals
from formbook.operators.saved_rows import starts, valid_payouts
from formbook.sinks.tables import write_table
from formbook.sources.tables import read_table
from formbook.workspace import resolve_output_folder

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
DISTINCT_SKETCH_BITS = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# The count error is at most 3.5 / MAX_TRACKED_URLS of the week's captures.
MAX_TRACKED_URLS = 4_096
# Far enough below 1% that estimation error cannot exclude a URL with a 1% share.
HEAVY_HITTER_THRESHOLD = 0.0075


def approx_active_horses(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct horses, jockeys and trainers that raced, by year and venue.

    HyperLogLog sketches are stored for each year and venue, then merged to compute subtotals.
    """
    id_cols = {"horses": "horse_id", "jockeys": "jockey_id", "trainers": "trainer_id"}
    sketch_aggs = {
        name: F.hll_sketch_agg(id_col, DISTINCT_SKETCH_BITS)
        for name, id_col in id_cols.items()
    }
    sketches_df = (
        starts(read_table(spark, data_dir, "result_rows"))
        .groupBy(*alias_columns(season=extract_year(), venue=extract_venue_code()))
        .agg(*alias_columns(starts="count(*)", **sketch_aggs))
    )
    stored_df = write_table(
        sketches_df, f"{resolve_output_folder(spark, output)}/activity_sketches"
    )
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name, True)) for name in id_cols
    }
    subtotals_df = with_subtotals(stored_df, "season", "venue")
    return subtotals_df.groupBy("season", "venue").agg(
        *alias_columns(starts="sum(starts)", **estimates)
    )


def approx_payout_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payout for each bet type, per year and overall."""
    payouts_df = valid_payouts(read_table(spark, data_dir, "payout_rows")).withColumn(
        "season", extract_year()
    )
    quantiles = F.percentile_approx("payout_yen", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        with_subtotals(payouts_df, "season")
        .groupBy("bet_type", "season")
        .agg(*alias_columns(payouts="count(*)", yen=quantiles))
        .selectExpr(
            "* EXCEPT (yen)",
            "yen[0] AS p50_yen",
            "yen[1] AS p90_yen",
            "yen[2] AS p99_yen",
        )
    )


def approx_busiest_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the URLs that account for at least 1% of a week's fetches; URLs below 0.5% are never reported."""
    return (
        read_table(spark, data_dir, "race_pages")
        .select("capture_id", "url", utc_week_start("fetched_at").alias("week_start"))
        .distinct()
        .groupBy("week_start")
        .agg(
            *alias_columns(
                week_captures="count(*)",
                busiest=f"approx_top_k(url, {int(1 / HEAVY_HITTER_THRESHOLD)}, {MAX_TRACKED_URLS})",
            )
        )
        .selectExpr("week_start", "week_captures", "inline(busiest) AS (url, captures)")
        .where(F.col("captures") >= F.col("week_captures") * HEAVY_HITTER_THRESHOLD)
        .select("week_start", "url", "week_captures", "captures")
    )
