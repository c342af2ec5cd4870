"""Centred second moments for every column pair, computed over pairwise-complete rows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SCHEMA = """
    a bigint, b bigint, n bigint, product double, mean_a double, mean_b double, square_a double, square_b double,
    low_a double, low_b double, high_a double, high_b double"""


class Moments(NamedTuple):
    """Square matrices whose entry [a, b] describes column a over the rows where both a and b are present."""

    n: np.ndarray
    product: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    low: np.ndarray
    high: np.ndarray


def of_column_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition into one row of moments per column pair a <= b, skipping pairs with no complete rows."""
    total = None
    for batch in batches:
        if batch.num_rows:
            moments = _compute_moments(
                np.array(
                    [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                )
            )
            total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.nonzero(np.triu(total.n))
        columns = {
            "a": a,
            "b": b,
            "n": total.n[a, b].astype(np.int64),
            "product": total.product[a, b],
        }
        for name in ("mean", "square", "low", "high"):
            matrix = getattr(total, name)
            columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        yield pa.record_batch(columns)


def _compute_moments(columns: np.ndarray) -> Moments:
    present = ~np.isnan(columns)
    # Centre on the median to avoid catastrophic cancellation from large offsets or outliers.
    medians = np.array(
        [
            [np.median(values[valid]) if valid.any() else 0.0]
            for values, valid in zip(columns, present)
        ]
    )
    shifted = np.where(present, columns - medians, 0.0)
    mask = present.astype(float)
    n, sums = mask @ mask.T, shifted @ mask.T
    means = sums / np.maximum(n, 1)
    return Moments(
        n=n,
        product=shifted @ shifted.T - sums * means.T,
        mean=medians + means,
        square=shifted**2 @ mask.T - sums * means,
        low=_pairwise_extremes(np.fmin, columns, present),
        high=_pairwise_extremes(np.fmax, columns, present),
    )


def _pairwise_extremes(
    ufunc: np.ufunc, columns: np.ndarray, present: np.ndarray
) -> np.ndarray:
    """Compute the min or max per column pair. Complete rows are reduced once; only the rest are scanned per column."""
    is_complete = present.all(axis=0)
    complete_extremes = ufunc.reduce(columns, axis=1, where=is_complete, initial=np.nan)
    incomplete = columns[:, ~is_complete]
    per_column = [
        ufunc.reduce(incomplete, axis=1, where=valid, initial=np.nan)
        for valid in present[:, ~is_complete]
    ]
    return ufunc(complete_extremes, per_column).T


def _merge_moments(left: Moments, right: Moments) -> Moments:
    """Merge partial moments with the parallel algorithm of Chan, Golub and LeVeque (1983)."""
    n = left.n + right.n
    delta = right.mean - left.mean
    right_weight = right.n / np.maximum(n, 1)
    return Moments(
        n=n,
        product=left.product + right.product + left.n * right_weight * delta * delta.T,
        mean=left.mean + delta * right_weight,
        square=left.square + right.square + left.n * right_weight * delta * delta,
        low=np.fmin(left.low, right.low),
        high=np.fmax(left.high, right.high),
    )
