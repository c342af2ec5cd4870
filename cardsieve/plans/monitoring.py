"""Monitoring jobs for the deployed model: alerts per merchant, feature drift and score drift."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.functions.numeric import array_of, double_literal
from cardsieve.operators.features import (
    unpivot_features,
    compute_scaler_statistics,
    with_features,
)
from cardsieve.operators.scoring import probability
from cardsieve.plans.datasets import load_complete_features
from cardsieve.schema import FEATURE_COLUMNS, SERVICE_MODEL
from cardsieve.sources.model_folder import ModelFolder
from cardsieve.sources.requests import parse_requests, read_requests
from cardsieve.sources.tables import HISTORY_TABLE, HOLDOUT_TABLE
from cardsieve.sources.workspace import materialize_to_parquet

# Bin edges for predicted probabilities. Most payments score near 0, so the bins widen towards 1.
PROBABILITY_EDGES = (0.0003, 0.001, 0.003, 0.01, 0.03, 0.1, 0.3, 0.6, 0.9)


def _load_features_by_day(spark: SparkSession, data: str) -> DataFrame:
    valid_requests = parse_requests(read_requests(spark, data)).filter("reason is null")
    return with_features(valid_requests).selectExpr(
        "date(received_at) as received_on", *FEATURE_COLUMNS
    )


def merchant_alert_summary(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    model: str = SERVICE_MODEL,
    threshold: float | None = None,
) -> DataFrame:
    """Summarise each merchant's true and false alerts, missed fraud and highest-scoring payment."""
    saved_model = ModelFolder(spark, models or data).model(model)
    agg_exprs = (
        "count(*) as n_rows",
        "count_if(alert) as n_alerts",
        "count_if(alert and is_fraud = 1) as n_true_alerts",
        "count_if(alert and is_fraud = 0) as n_false_alerts",
        "count_if(not alert and is_fraud = 1) as n_missed",
        "sum(if(alert, amount, 0)) as alert_amount",
        "min_by(txn_id, struct(-probability, txn_id)) as top_txn_id",
        "max(probability) as top_probability",
    )
    return (
        load_complete_features(spark, data, HISTORY_TABLE, "merchant_id", "amount")
        .withColumn("probability", probability(saved_model))
        .withColumn("alert", F.col("probability") >= saved_model.flags_from(threshold))
        .groupBy("merchant_id")
        .agg(*map(F.expr, agg_exprs))
    )


def feature_drift_by_day(
    spark: SparkSession, data: str, *, models: str | None = None
) -> DataFrame:
    """Measure daily feature drift in valid requests against the saved scaler. Shift 0 and ratio 1 mean no drift."""
    scaled = materialize_to_parquet(
        ModelFolder(spark, models or data)
        .scaler()
        .transform(_load_features_by_day(spark, data))
    )
    return compute_scaler_statistics(
        unpivot_features(scaled, "received_on"), ["received_on"]
    ).selectExpr(
        "received_on",
        "feature",
        "n as n_rows",
        "center as median_shift",
        "q3 - q1 as spread_ratio",
    )


def score_drift_by_day(
    spark: SparkSession,
    data: str,
    *,
    models: str | None = None,
    model: str = SERVICE_MODEL,
) -> DataFrame:
    """Compare each day's score distribution with the holdout baseline to detect drift long before labels arrive.

    ``stability_index`` is the population stability index over the ``PROBABILITY_EDGES`` bins, smoothed by adding 0.5
    to each count. Below 0.1 is commonly read as stable, above 0.25 as a shift. It is null without holdout payments.
    """
    saved_model = ModelFolder(spark, models or data).model(model)
    bins = range(len(PROBABILITY_EDGES) + 1)
    bin_expr = " + ".join(
        f"int(probability >= {double_literal(edge)})" for edge in PROBABILITY_EDGES
    )

    def compute_score_distribution(features: DataFrame, *keys: str) -> DataFrame:
        binned = features.withColumn(
            "probability", probability(saved_model)
        ).selectExpr(*keys, f"{bin_expr} as band")
        counts = binned.groupBy(*keys).agg(
            F.expr(array_of(f"count_if(band = {i})" for i in bins)).alias("counts")
        )
        n_rows = F.sum("n").over(Window.partitionBy(*keys))
        return counts.selectExpr(*keys, "posexplode(counts) as (band, n)").withColumns(
            {"n_rows": n_rows, "share": (F.col("n") + 0.5) / (n_rows + len(bins) / 2)}
        )

    baseline = compute_score_distribution(
        load_complete_features(spark, data, HOLDOUT_TABLE)
    ).selectExpr("band", "if(n_rows > 0, share, null) as usual")
    daily = compute_score_distribution(
        _load_features_by_day(spark, data), "received_on"
    ).join(baseline, "band")
    return daily.groupBy("received_on", "n_rows").agg(
        F.expr("sum((share - usual) * ln(share / usual)) as stability_index")
    )
