"""The cube method of balanced sampling (Deville and Tillé, 2004), with two balancing constraints.

Inclusion probabilities follow a random walk inside the unit cube. Every step lies in the null space
of the constraints, which preserves the expected document count and total size. Every step also has
zero mean, which preserves each document's inclusion probability. A step ends when a probability
reaches 0 or 1.
"""

from itertools import product

import numpy as np

NUM_CONSTRAINTS = 2

_TOLERANCE = 1e-9
_SEQUENTIAL_UNITS = 48
_MAX_SAMPLE_ATTEMPTS = 32


def draw_balanced_sample(
    probs: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
    size_tolerance: float,
) -> np.ndarray:
    """Run the flight and landing phases, retrying if the size error exceeds ``size_tolerance``.

    Retries occur only when single documents are large relative to the total. The total size then
    takes priority over exact inclusion probabilities, and the closest of a bounded number of
    attempts is returned.
    """
    best_sample, min_error = probs, np.inf
    for _ in range(_MAX_SAMPLE_ATTEMPTS):
        sample = run_landing_phase(run_flight_phase(probs, sizes, rng), sizes)
        if (error := abs((sample - probs) @ sizes)) < min_error:
            best_sample, min_error = sample, error
        if min_error <= size_tolerance:
            break
    return best_sample


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return new probabilities that preserve both totals, with at most two left fractional."""
    probs, sizes = probs.copy(), sizes.astype(float)
    largest_first = np.argsort(-sizes, kind="stable")
    while (
        len(largest_first := largest_first[is_fractional(probs[largest_first])])
        > NUM_CONSTRAINTS
    ):
        if len(largest_first) > _SEQUENTIAL_UNITS:
            groups = largest_first[: len(largest_first) // 3 * 3].reshape(-1, 3)
            directions = _triplet_directions(sizes[groups])
        else:
            groups = largest_first[None]
            directions = _sequential_direction(
                probs[largest_first], sizes[largest_first]
            )[None]
        probs[groups] = _take_random_step(probs[groups], directions, rng)
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining fractional probabilities, minimising size error and then count error."""
    probs = probs.copy()
    fractional_idx = np.flatnonzero(is_fractional(probs))

    def rounding_error(rounding: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(rounding) - probs[fractional_idx]
        return round(abs(delta @ sizes[fractional_idx]), 6), abs(delta.sum())

    probs[fractional_idx] = min(
        product((0, 1), repeat=len(fractional_idx)), key=rounding_error
    )
    return probs


def is_fractional(probs: np.ndarray) -> np.ndarray:
    """Return a mask of the probabilities strictly between 0 and 1."""
    return (probs > 0) & (probs < 1)


def _triplet_directions(sizes: np.ndarray) -> np.ndarray:
    """Return a direction for each document triplet that preserves its expected count and size."""
    directions = np.cross(sizes, np.ones(3))
    directions[~directions.any(axis=1)] = (1, -1, 0)
    return directions


def _sequential_direction(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a balanced direction that moves the first movable document, offset by all the others.

    This resolves large documents first and leaves small ones for the landing phase.
    """
    slack = np.minimum(probs, 1 - probs)
    constraints = np.stack([slack, slack * sizes / max(sizes.max(), 1)])
    null_space = np.linalg.svd(constraints)[2][NUM_CONSTRAINTS:]
    pivot = np.argmax(np.linalg.norm(null_space, axis=0) > 1e-6)
    return slack * (null_space[:, pivot] @ null_space)


def _take_random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward to a face of the cube in a zero-mean random step."""
    with np.errstate(divide="ignore", over="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / abs(directions)).min(
            axis=1
        )
        backward = (np.where(directions > 0, probs, 1 - probs) / abs(directions)).min(
            axis=1
        )
    steps = np.where(
        rng.random(len(probs)) * (forward + backward) < backward, forward, -backward
    )
    updated = probs + steps[:, None] * directions
    return np.where(
        abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )
