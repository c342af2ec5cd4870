"""DuckDB reference queries for the monitoring jobs."""

from cardsieve.plans.monitoring import PROBABILITY_EDGES
from cardsieve.plans.shared_sql import (
    FEATURE_COLUMNS_SQL,
    HISTORY_CTES,
    HOLDOUT_CTES,
    QUARTILE_COLUMNS_SQL,
    REQUEST_CTES,
    build_scoring_ctes,
    build_scaled_feature_ctes,
    build_query,
)

MERCHANT_ALERT_SUMMARY = build_query(
    HISTORY_CTES,
    build_scoring_ctes("history_complete"),
    """
    select merchant_id, count(*) as n_rows, count(*) filter (prediction = 1) as n_alerts,
           count(*) filter (prediction = 1 and is_fraud = 1) as n_true_alerts,
           count(*) filter (prediction = 1 and is_fraud = 0) as n_false_alerts,
           count(*) filter (prediction = 0 and is_fraud = 1) as n_missed,
           sum(prediction * amount) as alert_amount,
           first(txn_id order by probability desc, txn_id) as top_txn_id, max(probability) as top_probability
    from history join decisions using (txn_id) group by merchant_id""",
)

FEATURE_DRIFT_BY_DAY = build_query(
    REQUEST_CTES,
    build_scaled_feature_ctes("valid", "received_at"),
    f"""
    select received_on, feature, n_rows, median as median_shift, q3 - q1 as spread_ratio
    from (select received_at::date as received_on, feature, count(*) as n_rows, {QUARTILE_COLUMNS_SQL}
          from scaled group by all)""",
)

SCORE_DRIFT_BY_DAY = build_query(
    REQUEST_CTES,
    HOLDOUT_CTES,
    f"""
    seen as materialized (
        select *, row_number() over () as seen_no
        from (select received_at::date as received_on, {FEATURE_COLUMNS_SQL} from valid
              union all select null, {FEATURE_COLUMNS_SQL} from holdout_complete))""",
    build_scoring_ctes("seen", "seen_no"),
    f"""
    shares as (
        select received_on, low, count(*) as n_rows,
               (count(*) filter (probability >= low and probability < high) + 0.5)
                   / (count(*) + {(len(PROBABILITY_EDGES) + 1) / 2}) as share
        from (select received_on, probability, unnest({[0, *PROBABILITY_EDGES]}::double[]) as low,
                     unnest({[*PROBABILITY_EDGES, 2]}::double[]) as high
              from seen join decisions using (seen_no))
        group by all)""",
    """
    select received_on, n_rows, sum((share - usual) * ln(share / usual)) as stability_index
    from shares left join (select low, share as usual from shares where received_on is null) using (low)
    where received_on is not null group by all""",
)
