"""Executor-side flight and landing phases of the cube method for balanced sampling.

Each unit has an inclusion probability and two balancing variables: the document and word counts it would add to the
sample. See Deville and Tillé, "Efficient Balanced Sampling: The Cube Method" (2004).
"""

import numpy as np

# The landing phase exhaustively searches all roundings of at most this many units.
MAX_LANDING_UNITS = 14
# In the landing phase, a word-count error of one average document costs as much as an error of this many documents.
_WORD_BALANCE_WEIGHT = 50
_ROUNDING_TOLERANCE = 1e-9


def find_undecided_units(inclusion_probs: np.ndarray) -> np.ndarray:
    """Return the indices of units whose inclusion probability is strictly between 0 and 1."""
    return np.flatnonzero((inclusion_probs > 0) & (inclusion_probs < 1))


def run_flight_phase(
    inclusion_probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``MAX_LANDING_UNITS`` units remain undecided.

    Moving three units along the cross product of their balancing variables preserves both expected totals. Each step
    moves disjoint triples forward or backward along that direction until a probability reaches 0 or 1. The sign is
    drawn so that each unit's inclusion probability is unchanged in expectation.
    """
    inclusion_probs = inclusion_probs.copy()
    while len(units := find_undecided_units(inclusion_probs)) > MAX_LANDING_UNITS:
        num_triples = min(len(units) // 3, len(units) - MAX_LANDING_UNITS)
        triples = rng.permutation(units)[: 3 * num_triples].reshape(num_triples, 3)
        direction = _find_null_space_directions(
            balancing_vars[triples, 0], balancing_vars[triples, 1]
        )
        current = inclusion_probs[triples]
        max_forward = _max_step_size(current, direction)
        max_backward = _max_step_size(current, -direction)
        step = np.where(
            rng.random(num_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        inclusion_probs[triples] = np.where(
            np.abs(updated - updated.round()) < _ROUNDING_TOLERANCE,
            updated.round(),
            updated,
        )
    return inclusion_probs


def run_landing_phase(
    inclusion_probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round the remaining probabilities to minimize the error in both totals, weighting words above documents."""
    units = rng.permutation(find_undecided_units(inclusion_probs))
    if not len(units):
        return inclusion_probs
    roundings = (np.arange(1 << len(units))[:, None] >> np.arange(len(units))) & 1
    errors = (
        (roundings - inclusion_probs[units])
        @ balancing_vars[units]
        / balancing_vars[units].mean(axis=0)
        * (1, _WORD_BALANCE_WEIGHT)
    )
    rounded_probs = inclusion_probs.copy()
    rounded_probs[units] = roundings[np.square(errors).sum(axis=1).argmin()]
    return rounded_probs


def _find_null_space_directions(
    doc_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    direction = np.cross(doc_counts, word_counts)
    # If all three units have the same document length, the constraints are collinear, so a transfer between two units
    # that preserves one total preserves both.
    fallback_direction = np.cross(doc_counts, (0, 0, 1))
    return np.where(direction.any(axis=1, keepdims=True), direction, fallback_direction)


def _max_step_size(inclusion_probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return the largest step along ``direction`` that keeps each triple's probabilities within [0, 1]."""
    with np.errstate(divide="ignore"):
        return (
            np.where(direction > 0, 1 - inclusion_probs, inclusion_probs)
            / np.abs(direction)
        ).min(axis=1)
