"""Conditional logit, the standard model for predicting race winners (Bolton and Chapman, 1986).

A runner's win probability is proportional to exp(offset + weights . features) within its race. MLlib
has no such model, so it is fitted by Newton's method: each iteration is one aggregation over the
runners, and yields a gradient and a Hessian per period.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.relational import alias_columns

# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
STEP_TOLERANCE = 1e-3
MAX_PASSES = 200
# Weights are rounded to this many decimals so that floating-point summation order does not affect them.
DECIMALS = 6


@dataclass(frozen=True)
class ChoiceModel:
    """Weights for the ``features`` columns, keyed by the last period in their training data."""

    features: Sequence[str]
    weights: Mapping[int, Sequence[float]]

    def utility(self, cutoff_period: str) -> Column:
        """Score runners with the latest weights trained only on periods up to and including ``cutoff_period``.

        ``cutoff_period`` is a SQL expression. If no such weights exist, the score is just the offset.
        """
        cases = [
            f"if(({cutoff_period}) >= {period}, {self._dot(self.weights[period])}, NULL)"
            for period in sorted(self.weights, reverse=True)
        ]
        return F.expr(f"offset + coalesce({', '.join([*cases, '0'])})")

    def _dot(self, weights: Sequence[float]) -> str:
        return " + ".join(
            f"{weight}D * {feature}" for weight, feature in zip(weights, self.features)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table of ``period``, ``feature`` and ``weight``."""
        rows = [
            {"period": period, "feature": feature, "weight": weight}
            for period, weights in self.weights.items()
            for feature, weight in zip(self.features, weights)
        ]
        schema = pa.schema(
            {"period": pa.int32(), "feature": pa.string(), "weight": pa.float64()}
        )
        spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(
            1
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChoiceModel":
        """Load a model written by :meth:`save`."""
        weights = {
            (row.period, row.feature): row.weight
            for row in spark.read.parquet(path).collect()
        }
        features = sorted({feature for _, feature in weights})
        return cls(
            features,
            {
                period: [weights[period, name] for name in features]
                for period, _ in weights
            },
        )


def _compute_derivatives(
    examples: DataFrame, model: ChoiceModel
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return each period's log-likelihood gradient and negative Hessian, evaluated at that period's weights."""
    features = model.features
    feature_pairs = [(a, b) for a in features for b in features]

    def weighted_mean(term: str, weight: str = "likelihood") -> str:
        return f"sum({weight} * {term}) / sum({weight})"

    terms = [
        f"{weighted_mean(name, 'credit')} - {weighted_mean(name)}" for name in features
    ]
    terms += [
        f"{weighted_mean(' * '.join(sorted((a, b))))} - {weighted_mean(a)} * {weighted_mean(b)}"
        for a, b in feature_pairs
    ]
    sum_exprs = ", ".join(f"sum(terms[{i}])" for i in range(len(terms)))
    period_sums = (
        examples.withColumn("likelihood", F.exp(model.utility("period")))
        .groupBy("period", "race_id")
        .agg(
            *alias_columns(
                terms=f"if(sum(credit) > 0, array({', '.join(terms)}), NULL)"
            )
        )
        .where("terms IS NOT NULL")
        .groupBy("period")
        .agg(F.expr(f"array({sum_exprs})"))
    )
    n_features = len(features)
    return {
        period: (
            np.array(sums[:n_features]),
            np.reshape(sums[n_features:], (n_features, n_features)),
        )
        for period, sums in period_sums.collect()
    }


def fit_choice_model(
    examples: DataFrame, features: Sequence[str], prior_spread: float
) -> ChoiceModel:
    """Fit weights for each ``period`` on an expanding window of that period and all earlier ones.

    ``examples`` has ``period``, ``race_id``, ``offset``, the features, and the label ``credit``: each
    runner's share of the outcome, such as 1 for a winner and 0 otherwise. It is scanned once per
    iteration regardless of the number of periods, because each period's log-likelihood is approximated
    by a quadratic around its own weights, and later periods accumulate the earlier quadratics. Each
    weight has a zero-mean Gaussian prior with standard deviation ``prior_spread``.

    A period is frozen and filtered out once it and all earlier periods have converged. Later periods
    therefore cannot leak into earlier weights, even through the iteration count.

    Raises:
        RuntimeError: If any period does not converge within ``MAX_PASSES`` iterations.
    """
    zeros = np.zeros(len(features))
    weights = {}
    converged_state = (np.eye(len(features)) / prior_spread**2, zeros)
    for _ in range(MAX_PASSES):
        (precision, rhs), all_converged = converged_state, True
        for period, (gradient, neg_hessian) in sorted(
            _compute_derivatives(examples, ChoiceModel(features, weights)).items()
        ):
            prev_weights = np.array(weights.get(period, zeros))
            precision = precision + neg_hessian
            rhs = rhs + gradient + neg_hessian @ prev_weights
            step = np.linalg.solve(precision, rhs) - prev_weights
            weights[period] = np.round(
                prev_weights + step / max(1.0, np.linalg.norm(step)), DECIMALS
            ).tolist()
            all_converged &= np.linalg.norm(step) <= STEP_TOLERANCE
            if all_converged:
                converged_state = (precision, rhs)
                examples = examples.where(F.col("period") > period)
        if all_converged:
            return ChoiceModel(features, weights)
    raise RuntimeError(f"the choice model has not settled after {MAX_PASSES} passes")


def fit_and_reload(
    examples: DataFrame, features: Sequence[str], prior_spread: float, path: str
) -> ChoiceModel:
    """Fit and save a model, then reload it so that scoring uses exactly the persisted weights."""
    fit_choice_model(examples, features, prior_spread).save(examples.sparkSession, path)
    return ChoiceModel.load(examples.sparkSession, path)
