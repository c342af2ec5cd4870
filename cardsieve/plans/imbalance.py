"""Jobs that handle class imbalance with class weights, undersampling and SMOTE."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.learning.logistic import fit_logistic
from cardsieve.learning.training_set import TrainingSet, class_sizes, require_classes
from cardsieve.operators.copies import deduplicate_payments, get_deduplicated_ids
from cardsieve.operators.features import select_features
from cardsieve.operators.joins import skew_aware_join
from cardsieve.operators.neighbour_descent import approximate_neighbours
from cardsieve.operators.neighbours import DEFAULT_NEIGHBOURS, nearest_neighbours
from cardsieve.operators.sampling import survives_undersampling
from cardsieve.operators.smote import to_points, generate_synthetic_samples
from cardsieve.plans.datasets import (
    load_clean_features,
    load_clean_ids,
    compare_models,
    split_history,
)
from cardsieve.schema import FEATURE_COLUMNS, SEED, TEST_FRACTION
from cardsieve.session import run_concurrently
from cardsieve.sources.model_folder import ModelFolder
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import create_literal_table, read_trainable_payments
from cardsieve.sources.workspace import materialize_to_parquet


def class_balance_and_weights(spark: SparkSession, data: str) -> DataFrame:
    """Measure the class imbalance of the clean history and compute the class weights that offset it."""
    class_counts = (
        get_deduplicated_ids(read_trainable_payments(spark, data))
        .groupBy("is_fraud")
        .agg(F.count("*").alias("n_rows"))
    )
    return class_counts.selectExpr(
        "*",
        "100D * n_rows / sum(n_rows) over () as percent",
        "sum(n_rows) over () / (count(*) over () * n_rows) as balanced_weight",
        "if(is_fraud = 0, 1D, (sum(n_rows) over () - n_rows) / n_rows) as boost_weight",
    )


def random_undersample(
    spark: SparkSession, data: str, *, out: str | None = None, seed: int = SEED
) -> DataFrame:
    """Write ``balanced_txns``: the entire minority class and an equal-sized random sample of the majority class."""
    ids = load_clean_ids(spark, data)
    flagged_ids = ids.withColumn("kept", survives_undersampling(ids, seed))
    balanced = skew_aware_join(
        read_trainable_payments(spark, data),
        flagged_ids.filter("kept").select("txn_id"),
        ["txn_id"],
        "semi",
    )
    OutputStore(spark, out).table("balanced_txns", balanced)
    return flagged_ids


def _load_fraud_points(spark: SparkSession, data: str, models: str | None) -> DataFrame:
    frauds = select_features(
        deduplicate_payments(
            read_trainable_payments(spark, data).filter("is_fraud = 1")
        )
    )
    return to_points(ModelFolder(spark, models or data).scaler().transform(frauds))


def smote_neighbours(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
) -> DataFrame:
    """Find the exact ``k`` nearest neighbours among clean fraud rows, by distance between their scaled features."""
    return nearest_neighbours(_load_fraud_points(spark, data, models), k)


def approx_smote_neighbours(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    k: int = DEFAULT_NEIGHBOURS,
    recall: float = 0.95,
) -> DataFrame:
    """Find approximate nearest neighbours among fraud rows in linear time, with roughly the given ``recall``."""
    return approximate_neighbours(_load_fraud_points(spark, data, models), k, recall)


def smote_oversample(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    out: str | None = None,
    seed: int = SEED,
    recall: float = 1.0,
) -> DataFrame:
    """Generate synthetic fraud rows to match the legit row count, and write all rows to ``balanced_features``."""
    scaled_df = materialize_to_parquet(
        ModelFolder(spark, models or data)
        .scaler()
        .transform(load_clean_features(spark, data))
    )
    num_legit, num_fraud = class_sizes(scaled_df)
    synthetic = generate_synthetic_samples(
        to_points(scaled_df.filter("is_fraud = 1")), num_legit - num_fraud, seed, recall
    )
    balanced = scaled_df.unionByName(
        synthetic.withColumn("is_fraud", F.lit(1)), allowMissingColumns=True
    )
    written = OutputStore(spark, out).table("balanced_features", balanced)
    return written.filter("synthetic_no is not null").select(synthetic.columns)


def _undersample(train: TrainingSet, seed: int) -> TrainingSet:
    class_size = min(train.legit, train.frauds)
    return replace(
        train,
        rows=train.rows.filter(survives_undersampling(train.rows, seed)),
        legit=class_size,
        frauds=class_size,
    )


def _oversample(train: TrainingSet, seed: int, recall: float) -> TrainingSet:
    class_size = max(train.legit, train.frauds)
    minority_label = int(train.frauds < train.legit)
    synthetic = generate_synthetic_samples(
        to_points(train.rows.filter(f"is_fraud = {minority_label}")),
        2 * class_size - train.size,
        seed,
        recall,
    )
    synthetic_rows = synthetic.selectExpr(
        "synthetic_no as txn_id", f"{minority_label} as is_fraud", *FEATURE_COLUMNS
    )
    return replace(
        train,
        rows=train.rows.unionByName(synthetic_rows),
        legit=class_size,
        frauds=class_size,
    )


def compare_imbalance_strategies(
    spark: SparkSession,
    data: str,
    *,
    out: str | None = None,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    recall: float = 1.0,
) -> DataFrame:
    """Fit and rank four logistic regressions: baseline, class-weighted, undersampled and SMOTE.

    Only the training set is resampled, so the test set keeps the true fraud rate. With a ``recall`` below 1, SMOTE
    uses approximate nearest neighbours.
    """
    output = OutputStore(spark, out)
    features, test = split_history(spark, data, output, test_share, seed)
    train = TrainingSet.of(features)
    require_classes(train.legit, train.frauds, DEFAULT_NEIGHBOURS + 1, "SMOTE")
    strategies = {
        "baseline": lambda: train,
        "class_weight": lambda: train,
        "undersample": lambda: _undersample(train, seed),
        "smote": lambda: _oversample(train, seed, recall),
    }

    def fit_strategy(strategy: str):
        training_set = strategies[strategy]()
        model = fit_logistic(
            training_set, balanced=strategy == "class_weight", name=strategy
        ).model
        return model, (strategy, training_set.legit, training_set.frauds)

    models, class_counts = zip(
        *run_concurrently(
            spark, *(partial(fit_strategy, strategy) for strategy in strategies)
        )
    )
    results = compare_models(test, models).withColumnRenamed("model", "strategy")
    comparison = create_literal_table(
        spark, class_counts, "strategy string, train_legit bigint, train_fraud bigint"
    )
    comparison = comparison.join(results, "strategy")
    output.sheet("imbalance_comparison", comparison, "rank")
    return comparison
