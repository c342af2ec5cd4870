"""Decision threshold selection from logged model scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions.numeric import double_literal
from cardsieve.operators import metrics
from cardsieve.operators.joins import skew_aware_join
from cardsieve.operators.metrics import ABOVE_DEFAULT_CUT, AT_THRESHOLD
from cardsieve.plans.datasets import (
    BY_MODEL,
    load_scores_with_amounts,
    with_holdout_value,
)
from cardsieve.sources.output import OutputStore
from cardsieve.sources.tables import read_logged_scores
from cardsieve.sources.workspace import materialize


def best_f1_threshold(
    spark: SparkSession, data: str, *, out: str | None = None
) -> DataFrame:
    """Select the threshold that maximizes F1 for each logged model and write it at full precision.

    Rounding could push a threshold above the score it was derived from, leaving that payment unflagged.
    """
    scores = read_logged_scores(spark, data)
    best_f1 = metrics.select_best_f1(
        metrics.build_score_curve(scores, BY_MODEL), BY_MODEL
    ).filter("tp > 0")
    default_f1 = metrics.confusion(scores, BY_MODEL).selectExpr(
        "model_name", "f1 as f1_at_default"
    )
    thresholds = best_f1.selectExpr(
        "model_name", "threshold", "tp", "fp", "fn", *AT_THRESHOLD
    )
    thresholds = materialize(thresholds.join(default_f1, "model_name"))
    OutputStore(spark, out).json_lines("chosen_thresholds", thresholds)
    return thresholds


def threshold_for_target_recall(
    spark: SparkSession, data: str, *, target_pcts: Sequence[int] = (80, 90, 95)
) -> DataFrame:
    """Return the highest threshold that meets each target recall percentage, with its false positive count."""
    curve = metrics.build_score_curve(read_logged_scores(spark, data), BY_MODEL)
    thresholds = metrics.select_threshold_for_recall(curve, BY_MODEL, target_pcts)
    return thresholds.select(
        "model_name", "target_pct", "threshold", "tp", "fp", "precision", "recall"
    )


def threshold_carry_over(
    spark: SparkSession, data: str, *, early_days: float = 4.0
) -> DataFrame:
    """Tune each logged model's threshold on the first ``early_days`` days and evaluate it on the remaining days."""
    is_early = f"time_s < {double_literal(early_days * 86400)}"
    scores = materialize(
        with_holdout_value(
            read_logged_scores(spark, data), data, "is_early", is_early
        ).drop("txn_id")
    )
    best_f1 = metrics.select_best_f1(
        metrics.build_score_curve(scores.filter("is_early"), BY_MODEL), BY_MODEL
    ).filter("tp > 0")
    thresholds = materialize(
        best_f1.selectExpr("model_name", "threshold", "f1 as early_f1")
    )
    late_metrics = metrics.confusion(
        skew_aware_join(scores.filter("not is_early"), thresholds, BY_MODEL),
        BY_MODEL,
        "score >= threshold",
    )
    metric_exprs = (
        f"coalesce({name}, 0) as late_{name}" for name in ("tp", "fp", "fn", "f1")
    )
    return thresholds.join(late_metrics, "model_name", "left").selectExpr(
        *thresholds.columns, *metric_exprs
    )


def cheapest_threshold(
    spark: SparkSession, data: str, *, alert_cost: float = 10.0
) -> DataFrame:
    """Select the threshold that minimizes total cost for each logged model.

    A missed fraud costs its amount and each alert costs ``alert_cost``. ``saving`` is relative to raising no alerts.
    Ties resolve to the highest threshold, and the threshold is null if none yields a positive saving.
    """
    # Sum amounts as decimals so that the selected threshold does not depend on summation order.
    money_type = "decimal(24, 4)"
    scores = load_scores_with_amounts(spark, data).selectExpr(
        "*", f"cast(is_fraud * amount as {money_type}) as fraud_amount"
    )
    curve = metrics.build_score_curve(
        scores,
        BY_MODEL,
        like=read_logged_scores(spark, data),
        sums={"caught": "fraud_amount"},
    )
    savings = curve.selectExpr(
        "*",
        f"caught - (tp + fp) * cast({double_literal(alert_cost)} as {money_type}) as saving",
    )
    return savings.groupBy("model_name").agg(
        F.expr(
            "if(max(saving) > 0, max_by(score, struct(saving, score)), null) as threshold"
        ),
        F.expr(
            "if(max(saving) > 0, max_by(tp + fp, struct(saving, score)), 0) as n_alerts"
        ),
        F.expr("double(max(total_caught)) as fraud_amount"),
        F.expr("double(greatest(max(saving), 0)) as saving"),
        F.expr(
            f"double(coalesce(min_by(saving, if({ABOVE_DEFAULT_CUT}, score, null)), 0)) as saving_at_default"
        ),
    )
