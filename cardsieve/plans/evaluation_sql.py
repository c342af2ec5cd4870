"""DuckDB reference queries for the evaluation jobs."""

from cardsieve.plans.shared_sql import (
    VALID_SCORES_CTE,
    HOLDOUT_CTES,
    LOGGED_CURVE_CTES,
    MATCHED_SCORE_CTES,
    SCORES_WITH_AMOUNT_CTES,
    confusion,
    build_curve_ctes,
    build_scoring_ctes,
    build_query,
)

_RANK = "row_number() over (order by pr_auc desc, model_name)::int as rank"

CONFUSION_METRICS = build_query(
    VALID_SCORES_CTE,
    confusion("countable", "model_name"),
    "select *, (fp + tn) / (tp + fp + fn + tn) as all_legit_accuracy from confusion",
)

MODEL_LEADERBOARD = build_query(LOGGED_CURVE_CTES, f"select *, {_RANK} from areas")

PRECISION_RECALL_CURVE = build_query(
    LOGGED_CURVE_CTES,
    "select model_name, threshold, tp, fp, precision, recall, f1 from points",
)

GAIN_OVER_BASELINE = build_query(
    VALID_SCORES_CTE,
    """
    baseline as (select txn_id, is_fraud, score from countable where model_name = 'gbt_base'),
    rivals as (
        select *, txn_id in (select txn_id from baseline) as shared from countable where model_name != 'gbt_base'),
    compared as (
        select model_name, true as own, is_fraud, score from rivals where shared
        union all
        select model_name, false, is_fraud, score
        from baseline join (select distinct model_name, txn_id from rivals) using (txn_id))""",
    build_curve_ctes("compared", "model_name, own"),
    """
    select *, pr_auc - baseline_pr_auc as pr_auc_gain
    from (select model_name, count(distinct txn_id) filter (shared) as n_shared from rivals group by all)
    left join (select model_name, pr_auc from areas where own) using (model_name)
    left join (select model_name, pr_auc as baseline_pr_auc from areas where not own) using (model_name)""",
)

METRICS_BY_DAY = build_query(
    MATCHED_SCORE_CTES,
    build_curve_ctes("matched", "model_name, day_no"),
    confusion("matched", "model_name, day_no"),
    """
    select model_name, day_no, n_rows, n_fraud, precision, recall, pr_auc, roc_auc
    from areas join confusion using (model_name, day_no)""",
)

METRICS_BY_MERCHANT = build_query(
    MATCHED_SCORE_CTES,
    build_curve_ctes("matched", "model_name, merchant_id"),
    confusion("matched", "model_name, merchant_id"),
    "select model_name, merchant_id, tp, fp, fn, tn, pr_auc from areas join confusion using (model_name, merchant_id)",
)

SCORE_CALIBRATION = build_query(
    VALID_SCORES_CTE,
    """
    select model_name, (case when score < 0 then 0 when score >= 1 then 9 else floor(10 * score) end)::int as bin_no,
           count(*) as n_rows, avg(score) as mean_score, avg(is_fraud) as fraud_rate
    from countable group by all""",
)

FRAUD_AMOUNT_CAUGHT = build_query(
    SCORES_WITH_AMOUNT_CTES,
    """
    select model_name, count(*) as n_payments,
           coalesce(sum(amount) filter (is_fraud = 1 and score > 0.5), 0) as caught_amount,
           coalesce(sum(amount) filter (is_fraud = 1 and score <= 0.5), 0) as missed_amount,
           coalesce(sum(amount) filter (is_fraud = 0 and score > 0.5), 0) as blocked_legit_amount,
           caught_amount / nullif(caught_amount + missed_amount, 0) as caught_share
    from priced group by model_name""",
)

MODEL_SWAP_IMPACT = build_query(
    HOLDOUT_CTES,
    build_scoring_ctes("holdout_clean", every_model=True),
    """
    swaps as (
        select is_fraud, (old.probability > 0.5)::int as old_prediction, prediction as new_prediction, amount
        from holdout_clean join decisions using (txn_id) join probabilities as old using (txn_id)
        where model_name = 'boosted_trees'),
    cases as (
        select (range // 4)::int as is_fraud, (range // 2 & 1)::int as old_prediction,
               (range & 1)::int as new_prediction
        from range(8))""",
    """
    select is_fraud, old_prediction, new_prediction, count(amount) as n_rows, coalesce(sum(amount), 0) as total_amount
    from cases left join swaps using (is_fraud, old_prediction, new_prediction) group by all""",
)

EVALUATE_SAVED_MODELS = build_query(
    HOLDOUT_CTES,
    build_scoring_ctes("holdout_clean", every_model=True),
    "scores as (select model_name, is_fraud, probability as score from probabilities join holdout using (txn_id))",
    build_curve_ctes("scores", "model_name"),
    confusion("scores", "model_name"),
    f"""
    results as (
        select model_name, accuracy, precision, recall, f1, roc_auc, pr_auc, {_RANK},
               if('best_model' in (select model_name from saved_models), model_name = 'best_model', rank = 1) as chosen
        from areas join confusion using (model_name))""",
    """
    select results.*, threshold, best.precision as precision_at_threshold, best.recall as recall_at_threshold,
           best.f1 as f1_at_threshold
    from results left join best on chosen and best.model_name = results.model_name""",
)
