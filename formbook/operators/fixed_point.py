"""Fixed-point iteration over a DataFrame, with Anderson acceleration (Walker and Ni, 2011).

The values stay distributed. Each pass collects only a few dot products, which are used to choose the
next iterate: the weighted combination of recent estimates that minimises the residual.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.workspace import materialize, materialize_with_metrics

HISTORY_SIZE = 8


def _compute_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 and minimise the norm of the combined step, given the steps' Gram matrix."""
    norms = np.sqrt(np.diag(gram_matrix))
    cosines = gram_matrix / np.outer(norms, norms) + 1e-10 * np.eye(len(norms))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def solve_fixed_point(
    keys: DataFrame,
    step_fn: Callable[[DataFrame], DataFrame],
    tolerance: float,
    max_passes: int = 500,
) -> DataFrame:
    """Iterate each key's ``value`` from 0 until no ``step`` exceeds ``tolerance`` in magnitude, and return the values.

    ``step_fn`` takes the keys with their current ``value`` and returns each key with a proposed ``step``.
    The unaccelerated iteration must converge on its own. Anderson mixing only speeds it up, and restarts
    whenever the residual increases.

    Raises:
        RuntimeError: If the values have not converged after ``max_passes``.
    """
    key_cols = keys.columns
    state = materialize(
        keys.selectExpr("*", "array(0D) AS estimates", "array(0D) AS steps")
    )
    weights = np.ones(1)
    gram_matrix = np.zeros((0, 0))
    for _ in range(max_passes):
        history_len = min(len(gram_matrix), HISTORY_SIZE - 1)
        current_df = state.withColumn("weights", F.lit(weights.tolist())).selectExpr(
            "*",
            "aggregate(zip_with(estimates, weights, (e, w) -> e * w), 0D, (sum, x) -> sum + nvl(x, 0)) AS value",
        )
        updated_df = current_df.join(
            step_fn(current_df.select(*key_cols, "value")), key_cols
        ).selectExpr(
            *key_cols,
            f"array(value + step) || slice(estimates, 1, {history_len}) AS estimates",
            f"array(step) || slice(steps, 1, {history_len}) AS steps",
        )
        dot_products_sql = ", ".join(
            f"sum(steps[0] * steps[{i}])" for i in range(history_len + 1)
        )
        state, metrics = materialize_with_metrics(
            updated_df,
            largest=F.expr("max(abs(steps[0]))"),
            dots=F.expr(f"array({dot_products_sql})"),
        )
        if (metrics["largest"] or 0) <= tolerance:
            return state.selectExpr(*key_cols, "estimates[0] AS value")

        if history_len and metrics["dots"][0] > gram_matrix[0, 0]:
            history_len = 0
        gram_matrix = np.pad(gram_matrix[:history_len, :history_len], (1, 0))
        gram_matrix[0, :] = gram_matrix[:, 0] = metrics["dots"][: history_len + 1]
        weights = _compute_mixing_weights(gram_matrix)
    raise RuntimeError(f"no fixed point within {tolerance} after {max_passes} passes")
