"""Out-of-sample scoring: each fold is scored by a model and scaler fitted without that fold."""

from collections.abc import Callable
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions.numeric import array_of
from cardsieve.learning.logistic import fit_logistic
from cardsieve.learning.training_set import TrainingSet
from cardsieve.operators.features import (
    Scaler,
    unpivot_features,
    compute_scaler_statistics,
)
from cardsieve.operators.scoring import logistic
from cardsieve.schema import FEATURE_COLUMNS
from cardsieve.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from cardsieve.sources.tables import create_literal_table

# One model is fitted per fold, so this limits both the training cost and the size of the model table.
MAX_FOLDS = 10_000

_MODEL_SCHEMA = """
    train_rows bigint, intercept double, weights array<double>, centers array<double>, spreads array<double>"""


def score_out_of_sample(
    df: DataFrame, fold_col: str, is_train_fold: Callable
) -> DataFrame:
    """Add ``probability`` and ``train_rows`` using one class-balanced logistic regression per ``fold_col`` value.

    ``is_train_fold(source, target)`` returns whether the source fold is in the target fold's training set. It must
    accept both numbers and Columns: use ``operator.ne`` for cross-validation or ``operator.lt`` for walk-forward
    validation. Both new columns are null for folds whose training set is missing a class.
    """
    spark = df.sparkSession
    counts_df = df.groupBy(fold_col).agg(
        F.expr("count_if(is_fraud = 0)"), F.expr("count_if(is_fraud = 1)")
    )
    fold_counts = counts_df.limit(MAX_FOLDS + 1).collect()
    if len(fold_counts) > MAX_FOLDS:
        raise ValueError(
            f"{fold_col} has more than {MAX_FOLDS} values, each of which would need a model"
        )
    train_counts = {}
    for fold, *_ in fold_counts:
        train_folds = [row for row in fold_counts if is_train_fold(row[0], fold)]
        n_legit = sum(row[1] for row in train_folds)
        n_fraud = sum(row[2] for row in train_folds)
        if n_legit and n_fraud:
            train_counts[fold] = n_legit, n_fraud

    def fit_fold(fold: int, scaler_stats: list) -> tuple:
        scaler = Scaler.from_rows(row for row in scaler_stats if row.target == fold)
        train = TrainingSet(
            scaler.transform(df.filter(is_train_fold(F.col(fold_col), fold))),
            scaler,
            *train_counts[fold],
        )
        model = fit_logistic(train, balanced=True).model
        return (
            fold,
            train.size,
            model.intercept,
            model.weights,
            scaler.centers,
            scaler.spreads,
        )

    def replicate_per_fold(folds: tuple[int, ...], input_df: DataFrame) -> DataFrame:
        exploded_df = input_df.selectExpr(
            "*", f"explode({array_of(f'{fold}L' for fold in folds)}) as target"
        )
        return exploded_df.filter(is_train_fold(F.col(fold_col), F.col("target")))

    models = []
    for folds in batched(train_counts, MAX_CONCURRENT_ACTIONS):
        regroup = partial(replicate_per_fold, folds)
        scaler_stats = compute_scaler_statistics(
            unpivot_features(df, fold_col), ["target"], regroup
        ).collect()
        models += run_concurrently(
            spark, *(partial(fit_fold, fold, scaler_stats) for fold in folds)
        )

    models_df = create_literal_table(
        spark, models, f"{fold_col} bigint, {_MODEL_SCHEMA}"
    )
    terms = (
        f"weights[{i}] * (({name} - centers[{i}]) / spreads[{i}])"
        for i, name in enumerate(FEATURE_COLUMNS)
    )
    margin = F.expr(f"intercept + {' + '.join(terms)}")
    joined_df = df.join(F.broadcast(models_df), fold_col, "left")
    return joined_df.select(
        *df.columns, "train_rows", logistic(margin).alias("probability")
    )
