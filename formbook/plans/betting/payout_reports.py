"""Reports on the valid payouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.keys import extract_year, extract_venue_code
from formbook.operators.medians import exact_median
from formbook.operators.meetings import with_venue_name
from formbook.operators.relational import alias_columns, top_per_key, with_subtotals
from formbook.operators.saved_rows import valid_payouts
from formbook.sources.tables import read_table
from formbook.workspace import materialize

TOP_PAYOUTS = 10
BIG_PAYOUT_YEN = 10_000


def top_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten largest payouts of each year and bet type."""
    largest = top_per_key(
        valid_payouts(read_table(spark, data_dir, "payout_rows")),
        keys=["race_year", "bet_type"],
        order=[F.desc("payout_yen"), "race_id", "row_id"],
        count=TOP_PAYOUTS,
        rank="payout_rank",
    )
    return with_venue_name(
        largest.withColumn("venue", extract_venue_code()),
        read_table(spark, data_dir, "venues"),
    ).select(
        "race_year",
        "bet_type",
        "payout_rank",
        "race_id",
        "venue_name",
        "combination",
        "payout_yen",
    )


def payout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each bet type's payouts by year and venue, with all subtotals and exact medians."""
    valid = valid_payouts(read_table(spark, data_dir, "payout_rows"))
    payouts = materialize(
        valid.select(
            "race_id",
            "bet_type",
            "payout_yen",
            *alias_columns(season=extract_year(), venue=extract_venue_code()),
        )
    )
    keys = ["bet_type", "season", "venue"]
    # A race lies in one year and venue, so even the count of distinct races adds up across them.
    cells = payouts.groupBy(*keys).agg(
        *alias_columns(
            payouts="count(*)",
            races="count(DISTINCT race_id)",
            total_yen="sum(payout_yen)",
            max_yen="max(payout_yen)",
            big_payouts=f"count_if(payout_yen >= {BIG_PAYOUT_YEN})",
        )
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("payouts", "races", "total_yen", "big_payouts")
    ]
    totals = (
        with_subtotals(cells, "season", "venue")
        .groupBy(*keys)
        .agg(*sums, *alias_columns(max_yen="max(max_yen)"))
    )
    medians = exact_median(
        with_subtotals(payouts, "season", "venue"), keys, "payout_yen", "median_yen"
    )
    return totals.join(medians, keys).select(
        *keys, "payouts", "races", "total_yen", "max_yen", "median_yen", "big_payouts"
    )
