"""The cube method of balanced sampling (Deville and Tillé, 2004), balanced on document count and total size.

The inclusion probabilities form a point in the unit cube. The flight phase takes a random walk that preserves both
totals until nearly every probability is 0 or 1. The landing phase samples the remaining documents from the
best-balanced design that preserves their inclusion probabilities.
"""

from __future__ import annotations

import numpy as np

# Maximum number of fractional probabilities after the flight phase, few enough for landing to enumerate every outcome.
LANDING_SIZE = 12
# Worst-case RMS error, in documents, from rounding a total to whole documents of equal size.
DEFAULT_TOLERANCE = 0.5

_PRE_LANDING_SIZE = 96
_NOISE_SCALE = 1e-4
_PROBABILITY_EPSILON = 1e-12
# In the landing phase, a count error of one costs as much as a size error of this fraction of the median document size.
_DOCUMENT_COUNT_PENALTY = 0.05
# Cost of changing a probability, relative to the worst allowed imbalance, so that it happens only when unavoidable.
_PROBABILITY_PENALTY = 1e4
_MAX_PIVOTS = 500
_PIVOT_TOLERANCE = 1e-8


def is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly round all but at most ``LANDING_SIZE`` probabilities, preserving both totals and each expected value.

    Three documents under two constraints always have a feasible direction, so disjoint triples are updated at once.
    Triples are adjacent in size, which also keeps the sample's size distribution close to the source's. The last few
    documents are updated as one group, to resolve the largest first and leave the small ones for the landing phase.
    """
    probs = probs.copy()
    pending = np.argsort(-sizes, kind="stable")
    while len(pending := pending[is_fractional(probs[pending])]) > LANDING_SIZE:
        if len(pending) > _PRE_LANDING_SIZE:
            groups = pending[: len(pending) // 3 * 3].reshape(-1, 3)
            direction = np.cross(np.ones(3), sizes[groups])
            direction[~direction.any(axis=1)] = (1, -1, 0)
        else:
            groups = pending[None]
            direction = _null_space_direction(probs[pending], sizes[pending], rng)[None]
        forward = _max_step_size(probs[groups], direction)
        backward = _max_step_size(probs[groups], -direction)
        step = np.where(
            rng.random(len(groups)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        updated = probs[groups] + step[:, None] * direction
        probs[groups] = np.where(
            np.abs(updated - np.rint(updated)) < _PROBABILITY_EPSILON,
            np.rint(updated),
            updated,
        )
    return probs


def run_landing_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    leeway: float = DEFAULT_TOLERANCE,
) -> np.ndarray:
    """Randomly round the remaining probabilities, preserving their expected values and minimizing error in the totals.

    If one document is much larger than the rest, even the optimal design can have an RMS size error above ``leeway``
    times the median document size. The total size then takes priority: only the best-balanced outcomes are sampled,
    so these few inclusion probabilities may not be preserved.
    """
    probs = probs.copy()
    pending = np.flatnonzero(is_fractional(probs))
    if not len(pending):
        return probs
    outcomes = (np.arange(1 << len(pending))[:, None] >> np.arange(len(pending))) & 1
    deltas = outcomes - probs[pending]
    size_errors = np.abs(deltas @ sizes[pending]) / max(np.median(sizes), 1)
    costs = size_errors**2 + (_DOCUMENT_COUNT_PENALTY * deltas.sum(axis=1)) ** 2
    design = _solve_min_cost_design(outcomes, probs[pending], costs)
    if design @ size_errors**2 > leeway**2 + _PIVOT_TOLERANCE:
        near_best = size_errors <= size_errors.min() + _DOCUMENT_COUNT_PENALTY
        outcomes, design = outcomes[near_best], _solve_min_cost_design(
            outcomes[near_best], probs[pending], costs[near_best]
        )
    probs[pending] = rng.choice(outcomes, p=design)
    return probs


def _solve_min_cost_design(
    outcomes: np.ndarray, probs: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Find the minimum-cost distribution over ``outcomes`` that best matches ``probs``, using the simplex method.

    Each slack variable raises or lowers one probability. The initial basis is the cheapest outcome plus slack variables.
    """
    num_units = len(probs)
    slack = np.eye(num_units, num_units + 1)
    rhs = np.append(probs, 1)
    columns = np.vstack(
        [slack, -slack, np.column_stack([outcomes, np.ones(len(outcomes))])]
    )
    basis = np.append(
        np.arange(num_units) + num_units * outcomes[costs.argmin()],
        2 * num_units + costs.argmin(),
    )
    costs = np.append(
        np.full(2 * num_units, _PROBABILITY_PENALTY), costs / max(costs.max(), 1)
    )
    initial_basis = columns[basis]
    for _ in range(_MAX_PIVOTS):
        inverse = np.linalg.inv(columns[basis])
        gains = columns @ (inverse @ costs[basis]) - costs
        entering = np.argmax(gains.round(8))
        if gains[entering] <= _PIVOT_TOLERANCE:
            break
        direction = columns[entering] @ inverse
        leaving_candidates = np.flatnonzero(direction > _PIVOT_TOLERANCE)
        # Equal probabilities cause ties at every pivot. The lexicographic ratio test prevents cycling.
        ratios = (np.vstack([rhs, initial_basis]) @ inverse)[
            :, leaving_candidates
        ] / direction[leaving_candidates]
        basis[leaving_candidates[np.lexsort(ratios.round(8)[::-1])[0]]] = entering
    design = np.bincount(
        basis, np.linalg.solve(columns[basis].T, rhs).clip(min=0), len(columns)
    )[2 * num_units :]
    return design / design.sum()


def _null_space_direction(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return a direction in the null space of the constraints that moves the first document's probability.

    The other probabilities move less the closer they are to 0 or 1. Noise keeps the direction nonzero when the
    constraints fix the first probability.
    """
    scale = np.sqrt(probs * (1 - probs))
    constraints, _ = np.linalg.qr(np.column_stack([scale, scale * sizes]))
    proposal = np.eye(1, len(sizes))[0] + _NOISE_SCALE * rng.standard_normal(len(sizes))
    return scale * (proposal - constraints @ (proposal @ constraints))


def _max_step_size(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each group's largest step along ``direction`` that stays within the unit cube."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )
