"""Datasets shared across jobs, so that they all define "train" and "test" consistently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators.copies import deduplicate_payments, get_deduplicated_ids
from cardsieve.operators.features import select_features
from cardsieve.operators.joins import skew_aware_join
from cardsieve.operators.metrics import evaluate
from cardsieve.operators.ordering import rank_by
from cardsieve.operators.sampling import side_of
from cardsieve.operators.scoring import Model, score_with_models
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import (
    HISTORY_TABLE,
    HOLDOUT_TABLE,
    filter_complete_payments,
    read_logged_scores,
    read_payments,
    read_table,
    read_trainable_payments,
)
from cardsieve.sources.workspace import materialize, materialize_to_parquet

BY_MODEL = ["model_name"]


def load_clean_features(
    spark: SparkSession, data: str, table: str = HISTORY_TABLE, *keep_columns: str
) -> DataFrame:
    """Load unscaled features of the complete, labelled, deduplicated payments used for training or evaluation."""
    return select_features(
        deduplicate_payments(read_trainable_payments(spark, data, table)), *keep_columns
    )


def load_clean_ids(
    spark: SparkSession, data: str, table: str = HISTORY_TABLE
) -> DataFrame:
    """Materialize ``txn_id`` and ``is_fraud`` of the clean payments, so sampling need not shuffle full rows."""
    return materialize(
        get_deduplicated_ids(read_trainable_payments(spark, data, table))
    )


def load_complete_features(
    spark: SparkSession, data: str, table: str = HISTORY_TABLE, *keep_columns: str
) -> DataFrame:
    """Load unscaled features of every row that can be scored, labelled or not."""
    return select_features(
        filter_complete_payments(read_table(spark, data, table)), *keep_columns
    )


def with_holdout_value(scores: DataFrame, data: str, name: str, expr: str) -> DataFrame:
    """Add ``expr`` from each score's holdout payment as column ``name``, dropping unmatched scores and null values."""
    payments = read_payments(
        scores.sparkSession, data, HOLDOUT_TABLE, needs_label=False
    )
    return skew_aware_join(
        scores,
        payments.selectExpr("txn_id", f"{expr} as {name}").filter(
            f"{name} is not null"
        ),
        ["txn_id"],
    )


def load_scores_with_amounts(spark: SparkSession, data: str) -> DataFrame:
    """Load the highest logged score per model and payment, with its ``amount``. Ties prefer the fraud label."""
    # Two scalar maxima allow a hash aggregate, whereas the maximum of a (score, label) struct would require a sort.
    aggregates = (
        "max(score) as top",
        "max(if(is_fraud = 1, score, null)) as top_as_fraud",
    )
    max_scores = (
        read_logged_scores(spark, data)
        .groupBy("model_name", "txn_id")
        .agg(*map(F.expr, aggregates))
    )
    amounts = (
        read_payments(spark, data, HOLDOUT_TABLE, needs_label=False)
        .filter("amount >= 0")
        .select("txn_id", "amount")
    )
    return max_scores.join(amounts, "txn_id").selectExpr(
        "model_name", "top as score", "int(top <=> top_as_fraud) as is_fraud", "amount"
    )


def compute_split_stats(deduplicated: DataFrame) -> dict[str, dict]:
    """Return the rows kept, duplicates dropped and fraud rate for each split (``side``)."""
    stats = deduplicated.groupBy("side").agg(
        F.expr("count(*) as rows_kept"),
        F.expr("sum(copy_count - 1) as copies_dropped"),
        F.expr("100 * avg(is_fraud) as fraud_pct"),
    )
    return {
        split: dict(zip(stats.columns[1:], values))
        for split, *values in stats.collect()
    }


def report_split_stats(
    output: OutputStore, deduplicated: DataFrame, total_rows: int
) -> None:
    """Record how many of ``total_rows`` payments were kept in each split, dropped as duplicates, or unusable."""
    split_stats = compute_split_stats(deduplicated)
    usable_rows = sum(
        stats["rows_kept"] + stats["copies_dropped"] for stats in split_stats.values()
    )
    output.record("sides", {"rows_not_usable": total_rows - usable_rows, **split_stats})


def load_usable_with_split(
    spark: SparkSession, data: str, test_share: float, seed: int
) -> DataFrame:
    """Load the usable history with a ``side`` column holding each row's stratified train/test assignment."""
    usable = read_trainable_payments(spark, data)
    # Finding the split cutoffs scans the ids several times. Materialize them so the all-column filter runs only once.
    return usable.withColumn(
        "side",
        side_of(materialize(usable.select("txn_id", "is_fraud")), test_share, seed),
    )


def split_history(
    spark: SparkSession, data: str, output: OutputStore, test_share: float, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return train and test features from a stratified split of the usable history, deduplicated within each split."""
    deduplicated = deduplicate_payments(
        load_usable_with_split(spark, data, test_share, seed), ["side"]
    )
    features = materialize_to_parquet(
        select_features(deduplicated, "side", "copy_count")
    )
    report_split_stats(output, features, read_table(spark, data, HISTORY_TABLE).count())
    return tuple(
        features.filter(F.col("side") == name).drop("side", "copy_count")
        for name in ("train", "test")
    )


def compare_models(test: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row of metrics per ``model``, evaluated on the same test features and ranked by average precision."""
    results = evaluate(materialize(score_with_models(test, models)), BY_MODEL)
    ranked = results.select(
        F.col("model_name").alias("model"),
        *("tp", "fp", "fn", "tn", "precision", "recall", "f1", "pr_auc", "roc_auc"),
        rank_by("pr_auc", "model_name").alias("rank"),
    )
    return materialize(ranked)
