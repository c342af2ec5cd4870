"""Tree ensemble predictions and SHAP values for one batch, passed as ``columns`` with shape (features, rows)."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# SHAP values are computed per branch of about this many splits, giving at most 2 ** 11 decision patterns.
MAX_BRANCH_SPLITS = 11
# Traverse about this many (tree, row) pairs at once, so that small batches still vectorize well.
TRAVERSAL_BATCH_PAIRS = 1 << 13


class TreeEnsemble(NamedTuple):
    """The nodes of all trees, concatenated into parallel arrays. A leaf is its own left and right child."""

    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    split_at: np.ndarray
    children: np.ndarray
    leaf_value: np.ndarray
    cover: np.ndarray


def sum_leaf_values(trees: TreeEnsemble, columns: np.ndarray) -> np.ndarray:
    """Sum each row's leaf values across all trees. A value equal to the split threshold goes left."""
    flat_values = columns.ravel()
    children = trees.children.ravel()
    rows = np.arange(columns.shape[1])
    feature_offsets = trees.feature * columns.shape[1]
    total = np.zeros(len(rows))
    trees_per_batch = 1 + TRAVERSAL_BATCH_PAIRS // (len(rows) + 1)
    for start in range(0, len(trees.roots), trees_per_batch):
        roots = trees.roots[start : start + trees_per_batch]
        depths = trees.depths[start : start + trees_per_batch]
        node = children.take(
            2 * roots[:, None]
            + (columns[trees.feature[roots]] > trees.split_at[roots, None])
        )
        for _ in range(depths.max() - 1):
            goes_right = flat_values.take(
                feature_offsets.take(node) + rows
            ) > trees.split_at.take(node)
            node = children.take(node + node + goes_right)
        # Accumulate one tree at a time so that floating-point results do not depend on the batch size.
        for leaf_values in trees.leaf_value.take(node):
            total += leaf_values
    return total


def expected_leaf_sum(trees: TreeEnsemble) -> float:
    """Return the SHAP base value: the sum of each tree's cover-weighted mean leaf value."""
    weighted_sums = np.add.reduceat(trees.leaf_value * trees.cover, trees.roots)
    return float((weighted_sums / trees.cover[trees.roots]).sum())


def shap_values(trees: TreeEnsemble, columns: np.ndarray) -> np.ndarray:
    """Compute exact path-dependent SHAP values for ``sum_leaf_values`` (Lundberg, Erion and Lee, 2018).

    The result has shape (features, rows). A branch's contribution depends only on the row's decisions at the splits
    above its leaves, so it is computed once per decision pattern and reused for all matching rows.
    """
    shap = np.zeros_like(columns)
    points, weights = np.polynomial.legendre.leggauss(
        max(1, (int(trees.depths.max(initial=0)) + 1) // 2)
    )
    t = (points[:, None] + 1) / 2
    weights = weights[:, None] / 2
    for root in trees.roots.tolist():
        for path, splits in _partition_into_branches(trees, (root,)):
            patterns = np.zeros(
                columns.shape[1], np.min_scalar_type(2 ** len(splits) - 1)
            )
            for node in splits:
                patterns += patterns + (
                    columns[trees.feature[node]] > trees.split_at[node]
                )
            _, unique_idx, inverse_idx = np.unique(
                patterns, return_index=True, return_inverse=True
            )
            for feature, values in _branch_shap(
                trees, path, columns.take(unique_idx, axis=1), t, weights
            ).items():
                shap[feature] += values.take(inverse_idx)
    return shap


def _subtree_splits(trees: TreeEnsemble, node: int) -> list[int]:
    left, right = trees.children[node].tolist()
    return (
        []
        if left == node
        else [node, *_subtree_splits(trees, left), *_subtree_splits(trees, right)]
    )


def _partition_into_branches(
    trees: TreeEnsemble, path: tuple[int, ...]
) -> Iterator[tuple[tuple[int, ...], list[int]]]:
    """Partition the leaves below a ``path`` from the root, yielding (branch path, splits on and below that path)."""
    splits = [*path[:-1], *_subtree_splits(trees, path[-1])]
    if len(splits) <= max(MAX_BRANCH_SPLITS, len(path)):
        yield path, splits
    else:
        for child in trees.children[path[-1]].tolist():
            yield from _partition_into_branches(trees, (*path, child))


def _branch_shap(
    trees: TreeEnsemble,
    path: tuple[int, ...],
    columns: np.ndarray,
    t: np.ndarray,
    weights: np.ndarray,
) -> dict[int, np.ndarray]:
    """Compute the per-feature SHAP contributions of the leaves below ``path``.

    Suppose each feature is known with probability t. A leaf's weight then has one factor per feature on its path:
    t if the row follows all splits on that feature, plus (1 - t) times the cover fraction those splits retain.
    A Shapley value is the integral over t of the feature's marginal contribution (Owen, 1972). The integrand is a
    polynomial of degree less than the tree depth, so Gauss-Legendre quadrature at the points ``t`` is exact.
    """
    shap = defaultdict(float)
    next_on_path = dict(zip(path, path[1:]))

    def accumulate_shap(node: int, path_weight, feature_state: dict):
        """Return the weighted sum of leaf values below a node, adding each split's contribution to ``shap``."""
        left, right = trees.children[node].tolist()
        if left == node:
            return trees.leaf_value[node] * path_weight
        feature = int(trees.feature[node])
        on_path, cover_ratio, factor, effect = feature_state.get(
            feature, (True, 1.0, 1.0, 0.0)
        )
        other_factors = (
            path_weight / factor if feature in feature_state else path_weight
        )
        goes_right = columns[feature] > trees.split_at[node]
        total = 0.0
        for child, is_taken in ((left, ~goes_right), (right, goes_right)):
            if next_on_path.get(node, child) != child:
                continue
            child_on_path = on_path & is_taken
            child_cover_ratio = cover_ratio * trees.cover[child] / trees.cover[node]
            delta = child_on_path - child_cover_ratio
            child_factor = child_cover_ratio + t * delta
            child_effect = weights * delta / child_factor
            child_state = {
                **feature_state,
                feature: (child_on_path, child_cover_ratio, child_factor, child_effect),
            }
            subtree_sum = accumulate_shap(
                child, other_factors * child_factor, child_state
            )
            # Subtract the effect of any earlier split on this feature to avoid double-counting these leaves.
            shap[feature] += (subtree_sum * (child_effect - effect)).sum(axis=0)
            total = total + subtree_sum
        return total

    accumulate_shap(path[0], 1.0, {})
    return shap
