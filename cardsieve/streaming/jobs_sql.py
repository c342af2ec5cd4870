"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from cardsieve.plans.shared_sql import (
    RESPONSE_CTES,
    CLASS_COMPARISON_CTES,
    CSV_PARSING_CTES,
    HOLDOUT_CTES,
    confusion,
    build_scoring_ctes,
    build_query,
)

STREAM_CSV_INGEST = build_query(
    CSV_PARSING_CTES,
    """
    select file_name, count(*) as n_lines,
           count(*) filter (status = 'header') as n_header, count(*) filter (status = 'blank') as n_blank,
           count(*) filter (status = 'good') as n_good, count(*) filter (status = 'bad') as n_bad,
           count(*) filter (has_mark) as n_with_missing, count(*) filter (is_fraud = 1) as n_fraud
    from lines group by file_name""",
)

SCORE_REQUESTS_STREAM = build_query(
    RESPONSE_CTES,
    "select request_id, merchant_id, received_at, status, probability, prediction from answers",
)

STREAM_HOURLY_ALERTS = build_query(
    RESPONSE_CTES,
    """
    select date_trunc('hour', coalesce(sent_at, received_at)) as hour_start, count(*) as n_requests,
           count(*) filter (status = 'rejected') as n_rejected, count(*) filter (prediction = 1) as n_alerts,
           coalesce(sum(amount) filter (prediction = 1), 0) as alert_amount
    from (select distinct on (request_id, merchant_id, sent_at, received_at, payload) * from answers) group by all""",
)

STREAM_LIVE_METRICS = build_query(
    HOLDOUT_CTES,
    build_scoring_ctes("holdout_complete"),
    "judged as (select * from holdout join decisions using (txn_id) where is_fraud is not null)",
    confusion("judged", "day_no", "prediction = 1"),
    "select * exclude (accuracy) from confusion",
)

STREAM_FEATURE_SEPARATION = build_query(
    CLASS_COMPARISON_CTES,
    """
    select column_name as feature, n_legit, n_fraud, mean_legit, mean_fraud, std, separation
    from contrast where column_name like 'v%' and n > 0""",
)
