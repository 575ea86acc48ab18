"""The cube method of balanced sampling (Deville and Tillé, 2004) with two balancing constraints.

Each unit has a size and an inclusion probability. The *flight phase* randomly moves probabilities
to 0 or 1 while preserving their expectations, the expected total size and the expected number of
units. The *landing phase* rounds the few remaining fractional probabilities.
"""

import numpy as np

# Maximum number of units left for the landing phase, which enumerates all of their roundings.
LANDING_UNITS = 12
# Roundings whose total size error is within this fraction of the mean unit size of the best one
# are treated as equally good. This is also the penalty for one unit too many or too few.
_LANDING_TOLERANCE = 0.05
_ROUNDING_ERROR = 1e-9


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most ``LANDING_UNITS`` probabilities to 0 or 1, preserving both totals.

    With two constraints, any three units have one degree of freedom. All triples are updated at
    once, each until one of its units reaches 0 or 1, so the number of iterations is logarithmic.
    """
    probs = probs.astype(float)
    undecided = np.flatnonzero(_is_fractional(probs))
    while len(undecided) > LANDING_UNITS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_UNITS)
        triples = undecided[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples].astype(float), np.ones(3))
        direction[~direction.any(axis=1)] = 1, -1, 0
        forward = _max_step_size(probs[triples], direction)
        backward = _max_step_size(probs[triples], -direction)
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        updated = probs[triples] + step[:, None] * direction
        is_decided = abs(updated - updated.round()) < _ROUNDING_ERROR
        probs[triples] = np.where(is_decided, updated.round(), updated)
        undecided = undecided[_is_fractional(probs[undecided])]
    return probs


def land(probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run the landing phase: sample one of the best-balanced roundings, weighted by likelihood."""
    probs = probs.copy()
    undecided = np.flatnonzero(_is_fractional(probs))
    if len(undecided):
        remaining = probs[undecided]
        sizes = sizes[undecided]
        roundings = (
            np.arange(2 ** len(remaining))[:, None] >> np.arange(len(remaining)) & 1
        )
        size_errors = abs((roundings - remaining) @ sizes) / max(sizes.mean(), 1)
        costs = (
            size_errors + _LANDING_TOLERANCE * (roundings - remaining).sum(axis=1) ** 2
        )
        candidates = roundings[costs <= costs.min() + _LANDING_TOLERANCE]
        likelihoods = np.where(candidates, remaining, 1 - remaining).prod(axis=1)
        probs[undecided] = rng.choice(candidates, p=likelihoods / likelihoods.sum())
    return probs


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each row's largest step along ``direction`` that keeps its probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / abs(direction)).min(axis=1)
