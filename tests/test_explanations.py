"""Tests for SHAP values and the jobs that report them, using brute-force Shapley values as the reference."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cardsieve.kernels import ensembles
from cardsieve.operators.features import Scaler
from cardsieve.operators.scoring import NODE_SCHEMA, Model
from cardsieve.plans.exploration_sql import EXPLORATORY_REPORT
from cardsieve.schema import FEATURE_COLUMNS
from tests.support import read_payment_features, read_parquet_output, apply_saved_scaler


def compute_expected_tree_output(
    tree: dict, features: dict, coalition: frozenset, node_no: int = 0
):
    """Return the expected tree output, averaging children by cover at splits on features outside ``coalition``."""
    node = tree[node_no]
    if node.left_no < 0:
        return node.leaf_value
    left, right = (
        compute_expected_tree_output(tree, features, coalition, child)
        for child in (node.left_no, node.right_no)
    )
    if node.feature in coalition:
        return np.where(features[node.feature] <= node.split_at, left, right)
    return (
        left * tree[node.left_no].cover + right * tree[node.right_no].cover
    ) / node.cover


def compute_shapley_values(players: set, value_fn) -> dict:
    """Return each player's Shapley value: the weighted mean marginal contribution over all coalitions."""
    coalitions = [
        frozenset(members)
        for size in range(len(players) + 1)
        for members in combinations(players, size)
    ]
    payoffs = {coalition: value_fn(coalition) for coalition in coalitions}
    return {
        player: sum(
            (payoffs[subset | {player}] - payoffs[subset])
            / (len(players) * math.comb(len(players) - 1, len(subset)))
            for subset in coalitions
            if player not in subset
        )
        for player in players
    }


def iter_leaf_games(tree: dict, features: dict, node_no: int = 0, path: tuple = ()):
    """Yield a (players, value_fn) cooperative game per leaf, over its path features. The games sum to the tree."""
    node = tree[node_no]
    if node.left_no < 0:
        yield (
            {name for name, _, _ in path},
            lambda coalition: node.leaf_value
            * math.prod(
                mask if name in coalition else cover_ratio
                for name, mask, cover_ratio in path
            ),
        )
        return
    goes_left = features[node.feature] <= node.split_at
    for child, mask in ((node.left_no, goes_left), (node.right_no, ~goes_left)):
        yield from iter_leaf_games(
            tree,
            features,
            child,
            (*path, (node.feature, mask * 1.0, tree[child].cover / node.cover)),
        )


def compute_reference_shap(model_dir: str, payments: pd.DataFrame) -> pd.DataFrame:
    features = {
        name: values.to_numpy()
        for name, values in apply_saved_scaler(model_dir, payments).items()
    }
    shap = {name: np.zeros(len(payments)) for name in FEATURE_COLUMNS}
    for _, nodes in (
        read_parquet_output(model_dir, "model_nodes")
        .query("model_name == 'best_model'")
        .groupby("tree_no")
    ):
        for game in iter_leaf_games(
            {node.node_no: node for node in nodes.itertuples()}, features
        ):
            for name, values in compute_shapley_values(*game).items():
                shap[name] += values
    return pd.DataFrame(shap, payments.index)


def rank_descending(values: pd.Series) -> dict:
    return (
        values.sort_index()
        .rank(method="first", ascending=False, na_option="bottom")
        .to_dict()
    )


@pytest.fixture(scope="module")
def holdout_shap(awkward) -> pd.DataFrame:
    return compute_reference_shap(
        awkward, read_payment_features(awkward, "holdout_complete")
    )


@pytest.fixture(scope="module")
def clean_shap(awkward, holdout_shap) -> pd.DataFrame:
    return holdout_shap.loc[read_payment_features(awkward, "holdout_clean").index]


def make_random_tree(rng: np.random.Generator, depth: int) -> pd.DataFrame:
    """Build a random tree from few features and thresholds, so paths repeat features and values tie with thresholds."""
    nodes = []

    def build_subtree(remaining_depth: int, cover: float) -> int:
        node = {
            "tree_no": 0,
            "node_no": len(nodes),
            "feature": "leaf",
            "split_at": 0.0,
            "left_no": -1,
            "right_no": -1,
        }
        nodes.append(node)
        node |= {
            "leaf_value": 0.0 if remaining_depth else rng.normal(),
            "cover": cover,
            "gain": 0.0,
        }
        if remaining_depth:
            left_fraction = rng.choice([1e-6, 0.2, 0.5, 0.9])
            node |= {
                "feature": FEATURE_COLUMNS[rng.integers(6)],
                "split_at": float(rng.integers(-1, 2)),
            }
            node["left_no"] = build_subtree(remaining_depth - 1, cover * left_fraction)
            node["right_no"] = build_subtree(
                rng.integers(remaining_depth), cover * (1 - left_fraction)
            )
        return node["node_no"]

    build_subtree(depth, 100.0)
    return pd.DataFrame(nodes)


@pytest.mark.parametrize("depth", [0, 1, 4, 9, 13])
def test_tree_scores_and_shap_values_match_reference_at_any_depth(depth):
    rng = np.random.default_rng(depth)
    nodes = make_random_tree(rng, depth)
    columns = rng.integers(-2, 3, (len(FEATURE_COLUMNS), 80)).astype(float)
    trees = Model(
        "m",
        "boosted",
        Scaler((), ()),
        nodes=pa.Table.from_pandas(nodes[::-1], NODE_SCHEMA),
    ).trees
    tree = {node.node_no: node for node in nodes.itertuples()}
    features = dict(zip(FEATURE_COLUMNS, columns))
    expected = compute_shapley_values(
        set(FEATURE_COLUMNS[:6]),
        lambda coalition: compute_expected_tree_output(tree, features, coalition),
    )
    for name, values in zip(FEATURE_COLUMNS, ensembles.shap_values(trees, columns)):
        np.testing.assert_allclose(values, expected.get(name, 0), atol=1e-12)
    np.testing.assert_array_equal(
        ensembles.sum_leaf_values(trees, columns),
        compute_expected_tree_output(tree, features, frozenset(FEATURE_COLUMNS)),
    )
    assert ensembles.expected_leaf_sum(trees) == pytest.approx(
        compute_expected_tree_output(tree, features, frozenset())
    )
