"""The cube method for balanced sampling (Deville and Tillé, 2004), balanced on sample count and total size."""

import numpy as np

# Probabilities within this tolerance of 0 or 1 are treated as decided.
TOLERANCE = 1e-9


def _find_null_space_direction(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a direction that preserves both totals and moves the first unit most.

    The other units compensate in proportion to their slack, ``p * (1 - p)``. Random noise keeps the direction
    non-zero even when the constraints fix the first unit.
    """
    slack = probs * (1 - probs)
    slack /= slack.sum()
    direction = rng.uniform(-1e-3, 1e-3, len(probs))
    direction[0] = 1
    direction -= slack @ direction
    deviations = sizes - sizes[-1]
    deviations = deviations - slack @ deviations
    if (variance := slack @ deviations**2) > 0:
        direction -= deviations * (slack @ (deviations * direction)) / variance
    return slack * direction


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, max_undecided: int, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``max_undecided`` (which must be at least 2) remain.

    Each step preserves the sum of the probabilities, their sum weighted by ``sizes``, and the expected value of
    each. Units are decided roughly in order, so pass the largest first.
    """
    probs = probs.copy()
    while True:
        undecided = np.flatnonzero((probs > TOLERANCE) & (probs < 1 - TOLERANCE))
        current = probs[undecided]
        if len(undecided) <= max_undecided:
            probs = probs.round()
            probs[undecided] = current
            return probs
        direction = _find_null_space_direction(current, sizes[undecided], rng)
        up_rate = direction / (1 - current)
        down_rate = direction / current
        forward = 1 / max(up_rate.max(), -down_rate.min())
        backward = 1 / max(down_rate.max(), -up_rate.min())
        probs[undecided] += direction * (
            forward if rng.uniform(0, forward + backward) < backward else -backward
        )


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the few undecided probabilities to 0 or 1, minimising the error in both totals.

    A count error of one is penalised like a size error of a quarter of the undecided units' mean size.
    """
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    if not len(undecided):
        return probs
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = roundings - probs[undecided]
    sizes = sizes[undecided]
    costs = (errors @ sizes) ** 2 + (errors.sum(axis=1) * max(sizes.mean(), 1) / 4) ** 2
    rounded = probs.copy()
    rounded[undecided] = roundings[costs.argmin()]
    return rounded
