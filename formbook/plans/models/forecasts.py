"""Forecast races from the holdout year onwards, using models trained on earlier years."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.relational import alias_columns
from formbook.operators.windows import (
    BEFORE,
    Framed,
    with_row_number,
    row_count,
    with_window_aggregates,
)
from formbook.plans.models.choice import fit_and_reload
from formbook.plans.models.features import (
    BACKING_FEATURE,
    CARD_FORM_FEATURES,
    CORRECTION_PRIOR_STD,
    FORM_PRIOR_STD,
    HOLDOUT_YEAR,
    MARKET_FEATURE,
    RECORD_FEATURE,
    build_labelled_entrants,
    with_baselines,
)
from formbook.sinks.tables import append_report, write_table
from formbook.sources.tables import read_table
from formbook.workspace import resolve_output_folder


def _read_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labelled_entrants(
        read_table(spark, data_dir, "card_rows"),
        read_table(spark, data_dir, "result_rows"),
    )


def _score_holdout(
    examples: DataFrame,
    features: list[str],
    prior_std: float,
    holdout_year: int,
    output_dir: str,
) -> DataFrame:
    """Train on races before ``holdout_year`` and return the holdout runners with their predicted ``utility``."""
    examples = examples.withColumn("period", F.lit(holdout_year - 1))
    model = fit_and_reload(
        examples.where(F.col("race_year") < holdout_year),
        features,
        prior_std,
        f"{output_dir}/model",
    )
    return examples.where(F.col("race_year") >= holdout_year).withColumn(
        "utility", model.utility("period")
    )


def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_year: int = HOLDOUT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Train a model that predicts each entrant's win probability from its card and prior results.

    The model uses the card odds as an offset and learns corrections to them, so it stays close to
    the market when training data is scarce. ``reports/held_out_loss`` compares the log loss of the two.
    """
    output_dir = resolve_output_folder(spark, output)
    examples = _read_entrants(spark, data_dir).select(
        "*", *alias_columns(offset=MARKET_FEATURE, credit="double(place <=> 1)")
    )
    scored = _score_holdout(
        examples,
        [BACKING_FEATURE, RECORD_FEATURE, *CARD_FORM_FEATURES],
        CORRECTION_PRIOR_STD,
        holdout_year,
        output_dir,
    )
    probabilities = with_baselines(
        scored,
        F.col("place") == 1,
        win_probability=F.exp("utility"),
        equal_chance=F.lit(1),
    )
    columns = [
        "race_id",
        "horse_no",
        "win_probability",
        "market_chance",
        "equal_chance",
        "sole_winner",
    ]
    forecasts = write_table(probabilities.select(*columns), f"{output_dir}/forecasts")
    loss_aggs = alias_columns(
        races="count(*)",
        model_loss="avg(-ln(win_probability))",
        card_odds_loss="avg(-ln(market_chance))",
        equal_chances_loss="avg(-ln(equal_chance))",
    )
    append_report(
        forecasts.where("sole_winner").agg(*loss_aggs),
        f"{output_dir}/reports/held_out_loss",
    )
    return forecasts.select("race_id", "horse_no", "win_probability")


def compute_pairwise_accuracy(ranked: DataFrame) -> DataFrame:
    """Compute the fraction of same-race pairs with different places that ``predicted_rank`` orders correctly.

    Pairs are counted without a self-join. Any two ranks have exactly one most significant differing bit,
    so a running count per bit gives the runners that were ranked ahead at that bit and also finished ahead.
    """
    finishers = with_window_aggregates(
        ranked.where("place IS NOT NULL"),
        ["race_id"],
        worst=Framed(F.max, F.col("predicted_rank")),
    )
    rank_bits = finishers.selectExpr(
        "*", "explode(sequence(0, int(log2(worst + 0.5)))) AS digit"
    ).selectExpr(
        "*",
        "shiftright(predicted_rank, digit + 1) AS so_far",
        "getbit(predicted_rank, digit) AS lower",
    )
    ahead_counts = {
        "ahead": row_count(BEFORE),
        "lower_ahead": Framed(F.count, F.expr("nullif(lower, 0)"), BEFORE),
    }
    concordant = "lower * (ahead - lower_ahead)"
    discordant = "(1 - lower) * lower_ahead"
    return (
        with_window_aggregates(
            rank_bits, ["race_id", "digit", "so_far"], ["place"], **ahead_counts
        )
        .agg(
            *alias_columns(
                pairs=f"zeroifnull(sum({concordant} + {discordant}))",
                in_order=f"zeroifnull(sum({concordant}))",
            )
        )
        .withColumn("share_in_order", F.try_divide("in_order", "pairs"))
    )


def finish_order_model(
    spark: SparkSession,
    data_dir: str,
    *,
    holdout_year: int = HOLDOUT_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Train a model that predicts the finishing order from form alone, without using the odds.

    Each finisher's label is the fraction of rivals it beat, which makes this a listwise ranking
    model (Cao et al., 2007). ``reports/held_out_order`` records its pairwise accuracy.
    """
    output_dir = resolve_output_folder(spark, output)
    examples = _read_entrants(spark, data_dir).select(
        "*", *alias_columns(offset="0D", credit="zeroifnull(score)")
    )
    scored = _score_holdout(
        examples,
        [RECORD_FEATURE, *CARD_FORM_FEATURES],
        FORM_PRIOR_STD,
        holdout_year,
        output_dir,
    )
    scored = scored.withColumn("weakness", -F.round("utility", 9))
    ranked = with_row_number(
        scored, ["race_id"], ["weakness", "horse_no"], "predicted_rank"
    )
    forecasts = write_table(
        ranked.select("race_id", "horse_no", "predicted_rank", "place"),
        f"{output_dir}/forecasts",
    )
    append_report(
        compute_pairwise_accuracy(forecasts), f"{output_dir}/reports/held_out_order"
    )
    return forecasts.drop("place")
