"""Check logistic regression models against a Newton's method reference with the same objective."""

import numpy as np
import pandas as pd
import pytest
from cardsieve.plans.imbalance import compare_imbalance_strategies
from cardsieve.schema import FEATURE_COLUMNS
from tests.support import frame, read_json_output, read_csv_output


def build_design_matrix(train: pd.DataFrame, payments: pd.DataFrame) -> np.ndarray:
    """Scale the features of ``payments`` by the median and IQR of ``train``, and append an intercept column."""
    q1, median, q3 = train[list(FEATURE_COLUMNS)].quantile([0.25, 0.5, 0.75]).to_numpy()
    return np.column_stack(
        [
            (payments[list(FEATURE_COLUMNS)] - median) / np.where(q3 > q1, q3 - q1, 1),
            np.ones(len(payments)),
        ]
    )


def fit_logistic_newton(train: pd.DataFrame, balanced: bool = True) -> np.ndarray:
    x = build_design_matrix(train, train)
    y = train.is_fraud.to_numpy()
    weights = len(y) / (2 * np.bincount(y)[y]) if balanced else np.ones(len(y))
    penalty = np.append(np.ones(len(FEATURE_COLUMNS)), 0)
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        hessian = (x.T * (weights * p * (1 - p))) @ x + np.diag(penalty)
        beta -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty * beta) / 2
    return beta


def assert_scores_match_reference(
    train: pd.DataFrame,
    payments: pd.DataFrame,
    scores: pd.Series,
    balanced: bool = True,
) -> None:
    assert list(scores.index) == list(payments.index)
    np.testing.assert_allclose(
        scores,
        1
        / (
            1
            + np.exp(
                -build_design_matrix(train, payments)
                @ fit_logistic_newton(train, balanced)
            )
        ),
        atol=5e-4,
    )


def test_imbalance_strategies_use_same_test_set(spark, trainable, out):
    results = frame(compare_imbalance_strategies(spark, trainable, out=out), "strategy")
    n_legit, n_fraud = results.loc["baseline", ["train_legit", "train_fraud"]]
    expected_sizes = {
        "class_weight": [n_legit, n_fraud],
        "undersample": [n_fraud, n_fraud],
        "smote": [n_legit, n_legit],
    }
    assert {
        name: list(results.loc[name, ["train_legit", "train_fraud"]])
        for name in expected_sizes
    } == expected_sizes
    assert set(results[["tp", "fp", "fn", "tn"]].sum(axis=1)) == {
        read_json_output(out, "sides")["test"]["rows_kept"]
    }
    assert (results.tp + results.fp).idxmin() == "baseline"
    assert results.pr_auc.min() >= 0.5
    assert read_csv_output(out, "imbalance_comparison").pr_auc.is_monotonic_decreasing
