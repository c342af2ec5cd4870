"""Check bootstrap intervals against single-node resampling."""

import numpy as np
import pandas as pd
import pytest

from cardsieve.kernels.resampling import draw_bootstrap_counts


def test_bootstrap_counts_from_separate_chunks_sum_to_class_size():
    counts = np.vstack(
        [draw_bootstrap_counts([1], 45, chunk_idx, 10, 4_000) for chunk_idx in range(5)]
    )
    assert set(counts.sum(axis=0)) == {45}
    assert counts.mean(axis=1) == pytest.approx(np.ones(45), abs=0.06)
    assert counts[:25].sum(axis=0).var() == pytest.approx(
        45 * 25 / 45 * 20 / 45, rel=0.1
    )
