"""Bootstrap resampling of a class whose rows are distributed across tasks."""

import numpy as np


def draw_bootstrap_counts(
    seed: list[int], size: int, block_id: int, block_size: int, n_resamples: int
) -> np.ndarray:
    """Count how often each row of one block is drawn when resampling all ``size`` rows with replacement.

    The result has shape (rows, resamples). The block range is repeatedly halved, splitting the draws binomially, until
    one block remains. Each split has its own deterministic seed, so tasks agree without coordination and the counts
    of each resample sum to exactly ``size`` across blocks.
    """
    draws, start, stop = np.full(n_resamples, size), 0, -(-size // block_size)

    def count_rows(start_block: int, stop_block: int) -> int:
        return min(stop_block * block_size, size) - start_block * block_size

    while stop - start > 1:
        rng, middle = np.random.default_rng([*seed, start, stop]), (start + stop) // 2
        left_draws = rng.binomial(
            draws, count_rows(start, middle) / count_rows(start, stop)
        )
        draws, start, stop = (
            (left_draws, start, middle)
            if block_id < middle
            else (draws - left_draws, middle, stop)
        )
    rng, n_rows = np.random.default_rng([*seed, start, stop]), count_rows(start, stop)
    return np.array(
        [
            np.bincount(rng.integers(n_rows, size=count), minlength=n_rows)
            for count in draws
        ],
        np.int32,
    ).T


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the rows of ``values`` by key and return the distinct keys and their sums."""
    order = np.argsort(keys)
    unique_keys, group_starts = np.unique(keys[order], return_index=True)
    return unique_keys, np.add.reduceat(values[order], group_starts, dtype=np.int64)
