"""Logistic regression on large sparse feature sets, where each feature has a fixed value whenever it is present.

MLlib would cache 12 bytes per non-zero entry, many times the size of the source text. Here each entry takes 2 bytes
and is never shuffled: every iteration sums the gradient within each partition.
"""

import logging
import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
from pyspark import Broadcast, StorageLevel
from pyspark.sql import DataFrame

from cardsieve.session import get_task_slots

log = logging.getLogger(__name__)

# A batch of examples: labels, non-zero counts per example and feature page, and feature offsets within each page.
SETS_SCHEMA = "labels binary, sizes binary, places binary"
PAGE_SIZE = 1 << 16
# Approximate maximum number of partial gradients merged at each treeReduce node.
FAN_IN = 16
# The optimiser uses the same settings as MLlib's logistic regression, so it finds the same model. It stops when the
# gradient norm, or the improvement over ``WATCHED_STEPS`` iterations, is within ``TOLERANCE`` relative to the loss.
MAX_STEPS = 100
REMEMBERED_STEPS = 10
WATCHED_STEPS = 20
MAX_TRIALS = 20
TOLERANCE = 1e-4
# Nearly separable classes have a tiny loss, so the improvement must also be within this fraction of the current loss.
CONVERGENCE_FRACTION = 0.01

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def pack_sets(
    labels: np.ndarray,
    row_indices: np.ndarray,
    feature_indices: np.ndarray,
    n_features: int,
) -> tuple[bytes, ...]:
    """Encode labels and sorted (row index, feature index) pairs as one ``SETS_SCHEMA`` row."""
    n_pages = -(-n_features // PAGE_SIZE)
    nnz_per_page = np.bincount(
        row_indices * n_pages + feature_indices // PAGE_SIZE,
        minlength=len(labels) * n_pages,
    )
    return (
        labels.astype(np.int8).tobytes(),
        nnz_per_page.astype(np.int32).tobytes(),
        feature_indices.astype(np.uint16).tobytes(),
    )


def fit_logistic_regression(
    feature_sets: DataFrame,
    values: np.ndarray,
    counts: np.ndarray,
    class_sizes: tuple[int, int],
    penalty: float,
) -> tuple[np.ndarray, float]:
    """Return the coefficients and unregularised intercept that minimise the total log loss plus the L2 ``penalty``.

    ``counts`` holds the number of examples containing each feature, by label. Label 1 is weighted to balance label 0.
    """
    sc = feature_sets.sparkSession.sparkContext
    total_weight = 2 * class_sizes[0]
    class_weights = class_sizes[0] / np.array(class_sizes)
    # Standardise features for the optimiser: centre each one and divide by its weighted standard deviation.
    frequencies = class_weights @ counts / total_weight
    sum_squares = frequencies * (
        class_weights @ (np.array(class_sizes)[:, None] - counts)
    )
    stddevs = np.abs(values) * np.sqrt(
        sum_squares / (total_weight - class_weights**2 @ class_sizes / total_weight)
    )
    scales = np.divide(1, stddevs, out=np.zeros(len(values)), where=stddevs > 0)
    # Quantising terms to this grid makes sums exact, so the model is independent of row order and partitioning.
    grid = 2.0 ** (total_weight.bit_length() - 50)
    cached_rdd = feature_sets.coalesce(
        get_task_slots(feature_sets.sparkSession)
    ).rdd.persist(StorageLevel.MEMORY_AND_DISK)
    depth = math.ceil(math.log(max(cached_rdd.getNumPartitions(), 2), FAN_IN))

    def unstandardise(params: np.ndarray) -> np.ndarray:
        weights = params[:-1] * scales * values
        return np.append(weights, params[-1] - _dot(weights, frequencies))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = sc.broadcast(unstandardise(params))
        aggregate_partition = partial(
            _sum_errors, model=model, class_weights=class_weights, grid=grid
        )
        sums = cached_rdd.mapPartitions(aggregate_partition).treeReduce(np.add, depth)
        model.destroy()
        feature_errors, (error, loss), coefficients = (
            sums[:-2],
            sums[-2:],
            params[:-1] * scales,
        )
        gradient = np.append(
            ((feature_errors - error * frequencies) * values + penalty * coefficients)
            * scales,
            error,
        )
        return (
            loss + penalty / 2 * _dot(coefficients, coefficients)
        ) / total_weight, gradient / total_weight

    try:
        solution = _minimise(objective, np.zeros(len(values) + 1))
    finally:
        cached_rdd.unpersist()
    return solution[:-1] * scales, float(unstandardise(solution)[-1])


def _sum_errors(
    rows: Iterable, model: Broadcast, class_weights: np.ndarray, grid: float
) -> Iterator[np.ndarray]:
    """Yield one array holding a partition's weighted errors per feature, followed by its total error and loss."""
    weights = model.value[:-1]
    intercept = model.value[-1]
    sums = np.zeros(len(weights) + 2)
    page_starts = np.arange(0, len(weights), PAGE_SIZE)
    for row in rows:
        labels, nnz_per_page, offsets = map(
            np.frombuffer, row, (np.int8, np.int32, np.uint16)
        )
        feature_indices = np.tile(page_starts, len(labels)).repeat(nnz_per_page)
        feature_indices += offsets
        nnz = nnz_per_page.reshape(len(labels), -1).sum(axis=1)
        margins = np.full(len(labels), intercept)
        margins[nnz > 0] += np.add.reduceat(
            weights.take(feature_indices), (nnz.cumsum() - nnz)[nnz > 0]
        )
        signs = 1 - 2 * labels
        scaled_weights = class_weights[labels] / grid
        losses = np.logaddexp(0, signs * margins)
        errors = np.rint(-signs * np.expm1(-losses) * scaled_weights)
        np.add.at(sums, feature_indices, errors.repeat(nnz))
        sums[-2:] += errors.sum(), np.rint(losses * scaled_weights).sum()
    yield sums * grid


def _minimise(objective: Objective, params: np.ndarray) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS (Nocedal, 1980)."""
    initial_loss, gradient = objective(params)
    loss = initial_loss
    history = deque(maxlen=REMEMBERED_STEPS)
    losses = deque([math.inf], WATCHED_STEPS)
    for _ in range(MAX_STEPS):
        gradient_converged = math.sqrt(_dot(gradient, gradient)) <= max(
            TOLERANCE * loss, 1e-8
        )
        if gradient_converged or losses[0] - loss <= min(
            TOLERANCE * initial_loss, CONVERGENCE_FRACTION * loss
        ):
            return params
        if not (
            result := _line_search(
                objective, params, loss, gradient, _newton_step(gradient, history)
            )
        ):
            break
        step, loss, next_gradient = result
        gradient_delta = next_gradient - gradient
        history.append((step, gradient_delta, _dot(step, gradient_delta)))
        losses.append(loss)
        params, gradient = params + step, next_gradient
    log.warning("the search ended at a loss of %g before it had converged", loss)
    return params


def _line_search(
    objective: Objective,
    params: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    direction: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return a step satisfying the strong Wolfe conditions with the resulting loss and gradient, or None on failure."""
    initial_slope = _dot(gradient, direction)
    step_size = 1.0
    best = (0.0, loss, initial_slope)
    bracket_end = None
    for _ in range(MAX_TRIALS):
        trial_loss, gradient = objective(params + step_size * direction)
        slope = _dot(gradient, direction)
        if (
            trial_loss > loss + 1e-4 * step_size * initial_slope
            or trial_loss >= best[1]
        ):
            bracket_end = step_size, trial_loss, slope
        elif abs(slope) <= 0.9 * abs(initial_slope):
            return step_size * direction, trial_loss, gradient
        else:
            if slope * (bracket_end[0] - best[0] if bracket_end else 1) >= 0:
                bracket_end = best
            best = step_size, trial_loss, slope
        step_size = (
            _cubic_minimum(*sorted([best, bracket_end]))
            if bracket_end
            else 1.5 * step_size
        )
    return None


def _cubic_minimum(left: tuple[float, ...], right: tuple[float, ...]) -> float:
    """Return the minimiser of the cubic through two (x, value, slope) points, clamped to the interval's middle 80%."""
    (start, left_value, left_slope), (end, right_value, right_slope) = left, right
    d1 = left_slope + right_slope - 3 * (right_value - left_value) / (end - start)
    d2 = math.sqrt(max(d1**2 - left_slope * right_slope, 0))
    divisor = right_slope - left_slope + 2 * d2
    return end - (end - start) * (
        min(max((right_slope + d2 - d1) / divisor, 0.1), 0.9) if divisor else 0.5
    )


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / math.sqrt(_dot(gradient, gradient))
    direction, alphas = -gradient, []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(_dot(step, direction) / curvature)
        direction -= alphas[-1] * gradient_delta
    _, gradient_delta, curvature = history[-1]
    direction *= curvature / _dot(gradient_delta, gradient_delta)
    for step, gradient_delta, curvature in history:
        direction += (alphas.pop() - _dot(gradient_delta, direction) / curvature) * step
    return direction


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS, so the result does not depend on the thread count."""
    return float((left * right).sum())
