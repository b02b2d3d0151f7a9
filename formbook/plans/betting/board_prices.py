"""Compare the odds quoted on the odds boards with actual payouts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.bets import STAKE_YEN
from formbook.operators.addresses import with_address
from formbook.operators.boards import BOARD_KEY, get_ticket_odds
from formbook.operators.relational import alias_columns
from formbook.operators.saved_rows import valid_payouts
from formbook.sources.tables import read_table
from formbook.workspace import materialize

# Inclusive lower bound of each odds band.
ODDS_BANDS = (1, 3, 10, 30, 100, 300, 1000)


def board_price_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returns of one ticket on every two- and three-horse closing quote, by bet type and odds band.

    ``promised_yen`` is what the winning tickets would have paid at their quoted odds. A race with no valid
    payout for a bet type is excluded for that type.
    """
    payout_map_agg = alias_columns(
        prices="map_from_entries(collect_list(struct(legs, payout_yen)))"
    )
    payouts = materialize(
        valid_payouts(read_table(spark, data_dir, "payout_rows"))
        .groupBy(*BOARD_KEY)
        .agg(*payout_map_agg)
    )
    tickets = get_ticket_odds(with_address(read_table(spark, data_dir, "odds_boards")))
    # Shuffle hash join: each task holds only its partition of the payouts and streams the much larger ticket side unsorted.
    settled = tickets.join(payouts.hint("shuffle_hash"), BOARD_KEY).withColumn(
        "payout_yen", F.expr("prices[legs]")
    )
    odds_band = F.greatest(
        *(
            F.when(F.col("odds") >= lower_bound, lower_bound)
            for lower_bound in ODDS_BANDS
        )
    )
    aggregates = alias_columns(
        tickets="count(*)",
        hits="count(payout_yen)",
        returned_yen="sum(zeroifnull(payout_yen))",
        promised_yen=f"sum(nvl2(payout_yen, odds * {STAKE_YEN}, 0))",
        return_rate=f"avg(zeroifnull(payout_yen)) / {STAKE_YEN}",
    )
    return settled.groupBy("bet_type", odds_band.alias("odds_from")).agg(*aggregates)
