"""Estimate the expected payout of each winning combination with robust regression, and flag outliers."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.functions.bets import BRACKET_QUINELLA, ticket_probability
from formbook.operators.relational import alias_columns
from formbook.operators.saved_rows import get_runners, valid_payouts
from formbook.sinks.tables import write_table
from formbook.sources.tables import read_table
from formbook.workspace import materialize, resolve_output_folder

SUSPICIOUS_RATIO = 10
# Bins per log unit in the 2D histogram of log probability and log payout used for the initial fit.
# Both values have a bounded range, so the histogram stays small regardless of row count.
CELLS_PER_UNIT = 10
# Residual, in log units, at which a row gets half the weight of one on the regression line.
CAUCHY_SCALE = 0.5
# Strength, roughly in rows, of the prior that payout is inversely proportional to probability (slope -1).
PRIOR_ROWS = 5
TOLERANCE = 1e-8
MAX_PASSES = 10_000
# Regression intercept and slope for each bet type.
PriceLines = dict[str, list[float]]


def get_payouts_with_log_probability(
    payout_rows: DataFrame, result_rows: DataFrame
) -> DataFrame:
    """Return valid payouts whose horses all have win odds, with the implied log probability as ``log_chance``."""
    race_odds = (
        get_runners(result_rows)
        .where("odds IS NOT NULL")
        .groupBy("race_id")
        .agg(
            *alias_columns(
                book="sum(1 / odds)",
                odds="map_from_entries(collect_list(struct(horse_no, odds)) FILTER (WHERE horse_no BETWEEN 0 AND 99))",
            )
        )
    )
    return (
        valid_payouts(payout_rows)
        .where(F.col("bet_type") != BRACKET_QUINELLA.name)
        .join(race_odds, "race_id")
        .where("forall(legs, leg -> map_contains_key(odds, leg))")
        .withColumn(
            "chances",
            F.expr("transform(legs, leg -> greatest(1 / odds[leg] / book, 1e-9))"),
        )
        .withColumn("log_chance", F.ln(ticket_probability(F.col("chances"))))
        .select("row_id", "race_id", "bet_type", "payout_yen", "log_chance")
    )


def fit_price_line(
    log_probs: np.ndarray, log_payouts: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Fit the intercept and slope by IRLS with Cauchy weights, shrinking the slope towards -1.

    Raises:
        RuntimeError: If the fit does not converge within ``MAX_PASSES`` iterations.
    """
    design = np.column_stack([np.ones(len(counts)), log_probs])
    penalty = np.diag([0, PRIOR_ROWS])
    coefs = np.array([np.inf, np.inf])
    weights = counts
    for _ in range(MAX_PASSES):
        weighted = design.T * weights
        prev_coefs = coefs
        coefs = np.linalg.solve(
            weighted @ design + penalty, weighted @ log_payouts + penalty @ [0, -1]
        )
        if np.abs(coefs - prev_coefs).max() <= TOLERANCE:
            return coefs.round(6).tolist()
        weights = counts / (1 + ((log_payouts - design @ coefs) / CAUCHY_SCALE) ** 2)
    raise RuntimeError(f"the price line has not settled after {MAX_PASSES} passes")


def _fit_initial_lines(payouts: DataFrame) -> PriceLines:
    """Fit each bet type's line to binned counts. This warm start avoids most full passes over the payouts."""
    bins = (
        F.round(value * CELLS_PER_UNIT) / CELLS_PER_UNIT
        for value in (F.col("log_chance"), F.ln("payout_yen"))
    )
    histogram = payouts.groupBy("bet_type", *bins).count().toArrow().to_pandas()
    by_type = histogram.sort_values(list(histogram)).groupby("bet_type")
    return {
        bet_type: fit_price_line(*group.drop(columns="bet_type").to_numpy().T)
        for bet_type, group in by_type
    }


def _predict_log_price(lines: PriceLines) -> Column:
    log_price = F.lit(None).cast("double")
    for bet_type, (intercept, slope) in lines.items():
        log_price = F.when(
            F.col("bet_type") == bet_type, intercept + slope * F.col("log_chance")
        ).otherwise(log_price)
    return log_price


def _run_irls_pass(payouts: DataFrame, lines: PriceLines) -> PriceLines:
    """Run one IRLS iteration of :func:`fit_price_line` over the unbinned payouts."""
    log_prob = F.col("log_chance")
    log_payout = F.ln("payout_yen")
    weighted = payouts.withColumn(
        "weight",
        1 / (1 + ((log_payout - _predict_log_price(lines)) / CAUCHY_SCALE) ** 2),
    )
    # Decimal sums are exact, so the coefficients do not depend on row order.
    terms = (
        F.col("weight") * term
        for term in (
            1,
            log_prob,
            log_prob * log_prob,
            log_payout,
            log_prob * log_payout,
        )
    )
    sums = weighted.groupBy("bet_type").agg(
        *(F.sum(term.cast("decimal(28, 14)")).cast("double") for term in terms)
    )
    return {
        bet_type: np.linalg.solve(
            [[sum_w, sum_x], [sum_x, sum_xx + PRIOR_ROWS]], [sum_y, sum_xy - PRIOR_ROWS]
        ).tolist()
        for bet_type, sum_w, sum_x, sum_xx, sum_y, sum_xy in sums.collect()
    }


def _estimate_payout_yen(payouts: DataFrame) -> Column:
    """Regress log payout on log probability for each bet type, and return the expected payout as a column.

    Raises:
        RuntimeError: If the fits do not converge within ``MAX_PASSES`` iterations.
    """
    lines = _fit_initial_lines(payouts)
    for _ in range(MAX_PASSES):
        prev_lines, lines = lines, _run_irls_pass(payouts, lines)
        if all(
            np.abs(np.subtract(line, prev_lines[name])).max() <= TOLERANCE
            for name, line in lines.items()
        ):
            return F.exp(
                F.round(
                    _predict_log_price(
                        {
                            name: np.round(line, 6).tolist()
                            for name, line in lines.items()
                        }
                    ),
                    9,
                )
            )
    raise RuntimeError(f"the price lines have not settled after {MAX_PASSES} passes")


def payout_anomalies(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Flag payouts that are over ten times, or under a tenth of, the amount expected from the win odds.

    All rows are used in the fit, but outliers are down-weighted.
    Flagged rows are written to ``review``.
    """
    payout_rows, result_rows = (
        read_table(spark, data_dir, name) for name in ("payout_rows", "result_rows")
    )
    payouts = materialize(get_payouts_with_log_probability(payout_rows, result_rows))
    predictions = payouts.withColumn(
        "expected_yen", _estimate_payout_yen(payouts)
    ).drop("log_chance")
    is_plausible = f"payout_yen BETWEEN expected_yen / {SUSPICIOUS_RATIO} AND expected_yen * {SUSPICIOUS_RATIO}"
    scored = predictions.withColumn("suspicious", ~F.expr(is_plausible))
    write_table(
        scored.where("suspicious"), f"{resolve_output_folder(spark, output)}/review"
    )
    return scored
