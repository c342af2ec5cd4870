"""Feature engineering and scaling jobs."""

from pyspark.sql import DataFrame, SparkSession

from cardsieve.functions.numeric import array_of
from cardsieve.operators.features import (
    Scaler,
    approximate_scaler_statistics,
    select_features,
    unpivot_features,
    compute_scaler_statistics,
)
from cardsieve.plans.datasets import (
    load_clean_features,
    load_complete_features,
    report_split_stats,
)
from cardsieve.schema import FEATURE_COLUMNS
from cardsieve.session import run_concurrently
from cardsieve.sources.model_folder import ModelFolder
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import HISTORY_TABLE, HOLDOUT_TABLE, read_payments
from cardsieve.sources.workspace import materialize, materialize_to_parquet


def engineer_features(spark: SparkSession, data: str) -> DataFrame:
    """Derive log amount and hour of day for every payment. A missing input affects only its own feature."""
    return select_features(read_payments(spark, data, needs_label=False))


def fit_robust_scaler(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Fit and save a scaler using each feature's exact median and interquartile range over the clean history."""
    statistics = materialize(
        compute_scaler_statistics(
            unpivot_features(materialize_to_parquet(load_clean_features(spark, data)))
        )
    )
    if rows := statistics.collect():
        ModelFolder(spark, OutputStore(spark, out).folder).save_scaler(
            Scaler.from_rows(rows)
        )
    position_expr = f"int(array_position({array_of(map(repr, FEATURE_COLUMNS))}, feature)) as position"
    return statistics.selectExpr(
        "feature", position_expr, "q1", "center", "q3", "spread"
    )


def approx_robust_scaler(
    spark: SparkSession, data: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the scaler in one pass over the clean history, each quartile within ``rank_error`` of its exact rank."""
    statistics = approximate_scaler_statistics(
        load_clean_features(spark, data), rank_error
    )
    return statistics.selectExpr(
        "feature", "n as n_rows", "q1", "center", "q3", "spread"
    )


def apply_saved_scaler(
    spark: SparkSession, data: str, *, models: str | None = None
) -> DataFrame:
    """Apply the saved scaler to the complete holdout payments without refitting it. The label column is optional."""
    return (
        ModelFolder(spark, models or data)
        .scaler()
        .transform(load_complete_features(spark, data, HOLDOUT_TABLE))
    )


def build_feature_tables(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Write scaled ``train_features`` from the history and scaled ``test_features`` from the holdout.

    Fits the scaler on the training set only, saves it and reports the excluded rows. If the history has no clean
    rows, no scaler is saved and the result is empty.
    """
    output = OutputStore(spark, out)
    train, test = run_concurrently(
        spark,
        lambda: materialize_to_parquet(
            load_clean_features(
                spark, data, HISTORY_TABLE, "'train' as side", "copy_count"
            )
        ),
        lambda: materialize_to_parquet(
            load_clean_features(
                spark, data, HOLDOUT_TABLE, "'test' as side", "copy_count"
            )
        ),
    )
    columns = ["side", "txn_id", "is_fraud", *FEATURE_COLUMNS]
    all_payments = read_payments(spark, data).union(
        read_payments(spark, data, HOLDOUT_TABLE)
    )
    statistics, _ = run_concurrently(
        spark,
        lambda: compute_scaler_statistics(unpivot_features(train)).collect(),
        lambda: report_split_stats(output, train.union(test), all_payments.count()),
    )
    if not statistics:
        return train.select(columns)
    scaler = Scaler.from_rows(statistics)
    train, test, _ = run_concurrently(
        spark,
        lambda: output.table("train_features", scaler.transform(train).select(columns)),
        lambda: output.table("test_features", scaler.transform(test).select(columns)),
        lambda: ModelFolder(spark, output.folder).save_scaler(scaler),
    )
    return train.union(test)
