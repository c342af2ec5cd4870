"""Classification metrics for any number of groups (models, days, merchants) in one job.

The input has the group's ``keys``, a ``score`` and the label ``is_fraud``.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions.numeric import array_of, double_literal, ratio_or_zero
from cardsieve.operators.joins import skew_aware_join
from cardsieve.operators.ordering import running_totals
from cardsieve.schema import DEFAULT_THRESHOLD
from cardsieve.session import shuffle_width
from cardsieve.sources.workspace import materialize

ABOVE_DEFAULT_CUT = f"score > {double_literal(DEFAULT_THRESHOLD)}"
AT_THRESHOLD = tuple(
    f"{metric} as {metric}_at_threshold" for metric in ("precision", "recall", "f1")
)

# Score buckets (bands) are hash-partitioned, so an even distribution needs many buckets per partition.
BANDS_PER_PARTITION = 16
MAX_BANDS = 100_000
# Fraction of scores sampled for the bucket boundaries, enough to balance buckets to within a few thousand rows.
BAND_SAMPLE_SHARE = 0.001

_RATES = (
    f"{ratio_or_zero('tp + tn', 'tp + fp + fn + tn')} as accuracy",
    f"{ratio_or_zero('tp', 'tp + fp')} as precision",
    f"{ratio_or_zero('tp', 'tp + fn')} as recall",
    f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} as f1",
)

# Aggregates over a curve. Average precision is a step sum, unlike MLlib's trapezoidal areaUnderPR. Its terms
# are summed as decimals, which is order-independent, so equivalent models tie exactly.
_BOTH_CLASSES = "sum(frauds) > 0 and sum(legit) > 0"
_PRECISION_SUM = "double(sum(if(frauds > 0, cast(frauds * (tp / (tp + fp)) as decimal(38, 20)), null)))"
_ORDERED_PAIRS = "sum(frauds * (total_fp - fp + legit / 2))"
_AREAS = (
    "sum(frauds + legit) as n_rows",
    "sum(frauds) as n_fraud",
    f"if({_BOTH_CLASSES}, {_PRECISION_SUM} / sum(frauds), null) as pr_auc",
    f"if({_BOTH_CLASSES}, {_ORDERED_PAIRS} / sum(frauds) / sum(legit), null) as roc_auc",
)


def _with_class_counts(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "*", "bigint(is_fraud) as frauds", "bigint(1 - is_fraud) as legit"
    )


def _confusion_counts(is_flagged: str) -> list[Column]:
    return [
        F.expr(f"sum(if({is_flagged}, frauds, 0)) as tp"),
        F.expr(f"sum(if({is_flagged}, legit, 0)) as fp"),
        F.expr(f"sum(if({is_flagged}, 0, frauds)) as fn"),
        F.expr(f"sum(if({is_flagged}, 0, legit)) as tn"),
    ]


def confusion(
    scores: DataFrame, keys: Sequence[str], is_flagged: str = ABOVE_DEFAULT_CUT
) -> DataFrame:
    """Compute tp, fp, fn, tn, accuracy, precision, recall and F1 for one decision rule. Supports streaming input."""
    return (
        _with_class_counts(scores)
        .groupBy(*keys)
        .agg(*_confusion_counts(is_flagged))
        .selectExpr("*", *_RATES)
    )


def build_score_curve(
    scores: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return each distinct score's ``frauds`` and ``legit`` counts, ``tp`` and ``fp`` at or above it, and totals.

    Tied scores are combined into one row map-side. ``sums`` specifies additional ``running_totals``.

    The scores are read twice: the first pass finds buckets of similar size, which only affects load balancing.
    If they are expensive to compute, pass a cheaper DataFrame with similar scores as ``like`` for that pass.
    """
    sums = {"tp": "frauds", "fp": "legit", **(sums or {})}
    score_counts = (
        _with_class_counts(scores)
        .groupBy(*keys, "score")
        .agg(*(F.sum(name).alias(name) for name in sums.values()))
    )
    bucketed = _with_score_buckets(score_counts, scores if like is None else like)
    return running_totals(bucketed, keys, "band", F.desc("score"), sums).drop("band")


def _with_score_buckets(score_counts: DataFrame, like: DataFrame) -> DataFrame:
    """Add the bucket index ``band``, which increases as the score decreases."""
    num_buckets = min(
        BANDS_PER_PARTITION * shuffle_width(score_counts.sparkSession), MAX_BANDS
    )
    negated_score = "0D - score as falling"
    sample = like.selectExpr(negated_score).sample(BAND_SAMPLE_SHARE, seed=0)
    edges = sample.approxQuantile(
        "falling", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(edges) or [0.0]), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="falling", outputCol="band")
    return bucketizer.transform(score_counts.selectExpr("*", negated_score)).drop(
        "falling"
    )


def summarize_curve(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_fraud``, exact ``pr_auc`` and ``roc_auc``, and the ``confusion`` metrics per group.

    The confusion metrics use the default threshold. The AUCs are null unless both classes are present.
    """
    summary = curve.groupBy(*keys).agg(
        *_confusion_counts(ABOVE_DEFAULT_CUT), *map(F.expr, _AREAS)
    )
    return summary.selectExpr("*", *_RATES)


def evaluate(
    scores: DataFrame, keys: Sequence[str], like: DataFrame | None = None
) -> DataFrame:
    """Build and summarize the score curve for each group."""
    return summarize_curve(build_score_curve(scores, keys, like), keys)


def operating_points(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return tp, fp, fn, precision, recall (null without frauds) and F1 at each threshold of the curve."""
    return curve.selectExpr(
        *keys,
        "score as threshold",
        "tp",
        "fp",
        "total_tp - tp as fn",
        "tp / (tp + fp) as precision",
        "try_divide(tp, total_tp) as recall",
        "2 * tp / (tp + fp + total_tp) as f1",
    )


def select_best_f1(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's operating point with the highest F1, breaking ties by lowest threshold."""
    # F1 only increases at scores with frauds. The last point is the fallback for groups without any.
    candidates = operating_points(
        curve.filter("frauds > 0 or tp + fp = total_tp + total_fp"), keys
    )
    best = candidates.groupBy(*keys).agg(
        F.expr("max_by(struct(*), struct(f1, -threshold)) as point")
    )
    return best.select("point.*")


def select_threshold_for_recall(
    curve: DataFrame, keys: Sequence[str], target_pcts: Sequence[int]
) -> DataFrame:
    """Return the highest threshold that reaches each recall ``target_pct``, for each group with frauds."""
    candidates = (
        operating_points(curve.filter("frauds > 0"), keys)
        .selectExpr("*", f"explode({array_of(map(int, target_pcts))}) as target_pct")
        .filter("100 * tp >= target_pct * (tp + fn)")
    )
    best = candidates.groupBy(*keys, "target_pct").agg(
        F.expr("max_by(struct(*), threshold) as point")
    )
    return best.select("point.*")


def approximate_areas(
    scores: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate ``pr_auc`` and ``roc_auc`` within ``tolerance``, usually in one scan and without sorting the scores.

    Scores are binned on a fixed log-odds grid, which preserves resolution near 0 and 1, and scores in the
    same bin are treated as tied. The unknown order within bins determines the error bound; groups whose
    bound exceeds the tolerance fall back to exact evaluation.
    """
    # Log odds of doubles lie between -745 and 37; scores outside (0, 1) extend the grid on either side.
    bin_expr = """
        floor(256 * case when score <= 0 then -750 - log1p(-score) when score >= 1 then 40 + ln(score)
                         else ln(score) - log1p(-score) end) as cell"""
    bin_counts = (
        _with_class_counts(scores)
        .groupBy(*keys, F.expr(bin_expr))
        .agg(
            *map(
                F.expr,
                (
                    "sum(frauds) as frauds",
                    "sum(legit) as legit",
                    "min(score) < max(score) as mixed",
                ),
            )
        )
    )
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(F.desc("cell"))
    running_counts = {
        "tp": F.sum("frauds").over(running_window),
        "fp": F.sum("legit").over(running_window),
    }
    curve = bin_counts.withColumns(
        {**running_counts, "total_fp": F.sum("legit").over(group_window)}
    )
    # Precision at a fraud is highest if the bin's frauds tie for first, and lowest right after the bin's legit rows.
    precision_range = (
        "tp / (tp + fp - legit) - (tp - frauds + 1) / (tp - frauds + 1 + fp)"
    )
    error_bound = f"""
        greatest({ratio_or_zero(f"sum(if(mixed and frauds > 0, frauds * ({precision_range}), 0))", "sum(frauds)")},
                 {ratio_or_zero("sum(if(mixed, frauds * (legit / 2), 0))", "double(sum(frauds)) * sum(legit)")})"""
    within_tolerance = F.expr(
        f"not ({_BOTH_CLASSES}) or {error_bound} <= {double_literal(tolerance)} as certain"
    )
    estimates = materialize(
        curve.groupBy(*keys).agg(*map(F.expr, _AREAS), within_tolerance)
    )
    accepted = estimates.filter("certain").drop("certain")
    fallback_keys = estimates.filter("not certain").select(*keys)
    if fallback_keys.isEmpty():
        return accepted
    exact = evaluate(skew_aware_join(scores, fallback_keys, keys, "semi"), keys)
    return accepted.unionByName(exact.select(*accepted.columns))
