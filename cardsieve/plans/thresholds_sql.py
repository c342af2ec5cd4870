"""DuckDB reference queries for the threshold selection jobs."""

from cardsieve.plans.shared_sql import (
    LOGGED_CURVE_CTES,
    MATCHED_SCORE_CTES,
    SCORES_WITH_AMOUNT_CTES,
    confusion,
    build_curve_ctes,
    build_query,
)

BEST_F1_THRESHOLD = build_query(
    LOGGED_CURVE_CTES,
    confusion("countable", "model_name"),
    """
    select model_name, threshold, best.tp, best.fp, p - best.tp as fn, best.precision as precision_at_threshold,
           best.recall as recall_at_threshold, best.f1 as f1_at_threshold, confusion.f1 as f1_at_default
    from best join confusion using (model_name) where p > 0""",
)

THRESHOLD_FOR_TARGET_RECALL = build_query(
    LOGGED_CURVE_CTES,
    """
    select model_name, target_pct, threshold, tp, fp, precision, recall
    from (select *, unnest([80, 90, 95]) as target_pct from points) where p > 0 and 100 * tp >= target_pct * p
    qualify threshold = max(threshold) over (partition by model_name, target_pct)""",
)

THRESHOLD_CARRY_OVER = build_query(
    MATCHED_SCORE_CTES,
    "early as (select * from matched where time_s < 345600), late as (select * from matched where time_s >= 345600)",
    build_curve_ctes("early", "model_name"),
    """
    select model_name, threshold, f1 as early_f1,
           count(*) filter (score >= threshold and is_fraud = 1) as late_tp,
           count(*) filter (score >= threshold and is_fraud = 0) as late_fp,
           count(*) filter (score < threshold and is_fraud = 1) as late_fn,
           if(late_tp = 0, 0, 2 * late_tp / (2 * late_tp + late_fp + late_fn)) as late_f1
    from best left join late using (model_name) where p > 0 group by model_name, threshold, f1""",
)

CHEAPEST_THRESHOLD = build_query(
    SCORES_WITH_AMOUNT_CTES,
    """
    savings as (
        select distinct model_name, score, count(*) over from_top as n_alerts,
               sum((is_fraud * amount)::decimal(24, 4) - 10) over from_top as saving
        from priced window from_top as (partition by model_name order by score desc)),
    cheapest as (
        select * from savings where saving > 0
        qualify row_number() over (partition by model_name order by saving desc, score desc) = 1),
    totals as (
        select model_name, sum(is_fraud * amount) as fraud_amount,
               coalesce(sum(is_fraud * amount - 10) filter (score > 0.5), 0) as saving_at_default
        from priced group by all)""",
    """
    select model_name, score as threshold, coalesce(n_alerts, 0) as n_alerts, fraud_amount,
           coalesce(saving, 0)::double as saving, saving_at_default
    from totals left join cheapest using (model_name)""",
)
