"""The cube method of balanced sampling, for two balancing variables.

See Deville and Tillé, "Efficient Balanced Sampling: The Cube Method" (2004). `amounts` has a row per unit
and a column per balancing variable, and `chances` holds the units' inclusion probabilities.
"""

import numpy as np

from matchlake.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

LANDING_UNITS = 10
_MAX_ATTEMPTS = 16
_LARGE_UNIT_SHARE = 0.05
_PROBABILITY_TOLERANCE = 1e-12


def fly(
    chances: np.ndarray, amounts: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase: move all but at most `LANDING_UNITS` inclusion probabilities to 0 or 1.

    Both totals and every unit's expected value are preserved. Each step moves randomly forwards or backwards in the
    null space of the undecided units' balancing variables until one of them is decided. The direction is the one
    that moves the largest unit most, so that large units are decided while enough others remain to offset them.
    A small amount of noise lets the others move if that unit cannot.
    """
    probs = chances.copy()
    undecided = np.argsort(-amounts[:, 0], kind="stable")
    while len(undecided := undecided[_is_undecided(probs[undecided])]) > LANDING_UNITS:
        target_direction = 1e-3 * random.random(len(undecided))
        target_direction[0] = 1
        constraints = np.linalg.qr(amounts[undecided]).Q
        probs[undecided] = _take_random_step(
            probs[undecided],
            target_direction - constraints @ (target_direction @ constraints),
            random,
        )
    return probs


def land(
    chances: np.ndarray, amounts: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the landing phase: decide the units left by the flight phase by enumerating every rounding.

    Among the roundings that keep the second total within 2, pick the one closest to the first total, breaking ties
    with a probability-weighted draw. This trades exact inclusion probabilities for balance, for these units only.
    """
    undecided = np.flatnonzero(_is_undecided(chances))
    undecided_probs = chances[undecided]
    roundings = np.arange(1 << len(undecided))[:, None] >> np.arange(len(undecided)) & 1
    errors = np.abs((roundings - undecided_probs) @ amounts[undecided]).round(6)
    gumbel_scores = roundings @ np.log(
        undecided_probs / (1 - undecided_probs)
    ) + random.gumbel(size=len(roundings))
    selection = chances.copy()
    selection[undecided] = roundings[
        np.lexsort(
            (-gumbel_scores, errors[:, 1], errors[:, 0], np.maximum(errors[:, 1], 2))
        )[0]
    ]
    return selection


def fly_and_land(
    chances: np.ndarray, amounts: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight and landing phases to decide every unit.

    A very large unit may be impossible to offset while preserving both totals, which unbalances the landing phase.
    Such a sample is rejected (Fuller, 2009). Later attempts first move the large units in steps that preserve only
    the first total. If no attempt is within tolerance of that total, the closest one is returned.
    """
    sizes, candidates = amounts[:, 0], []
    large_units = np.argsort(-sizes, kind="stable")[
        : np.count_nonzero(sizes > _LARGE_UNIT_SHARE * sizes.sum())
    ]
    for attempt in range(_MAX_ATTEMPTS if len(large_units) else 1):
        probs = chances.copy()
        for unit in large_units[: attempt // 2]:
            other_undecided = _is_undecided(probs) & (np.arange(len(sizes)) != unit)
            if _is_undecided(probs[unit]) and sizes[other_undecided].any():
                direction = other_undecided * -sizes[unit]
                direction[unit] = sizes[other_undecided].sum()
                probs = _take_random_step(probs, direction, random)
        selection = land(fly(probs, amounts, random), amounts, random)
        candidates.append((round(abs((selection - chances) @ sizes)), selection))
        if candidates[-1][0] <= np.median(sizes) / 4:
            break
    return min(candidates, key=lambda candidate: candidate[0])[1]


def _is_undecided(chances: np.ndarray) -> np.ndarray:
    return (chances > 0) & (chances < 1)


def _take_random_step(
    chances: np.ndarray, direction: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Step along `direction` until a probability reaches 0 or 1, drawing the sign to preserve expected values."""
    active_probs = chances[direction != 0]
    rates = direction[direction != 0]
    forward_step = (((rates > 0) - active_probs) / rates).min()
    backward_step = ((active_probs - (rates < 0)) / rates).min()
    probs = chances + direction * (
        forward_step
        if random.random() * (forward_step + backward_step) < backward_step
        else -backward_step
    )
    return np.where(
        np.abs(probs - probs.round()) < _PROBABILITY_TOLERANCE,
        np.abs(probs.round()),
        probs,
    )
