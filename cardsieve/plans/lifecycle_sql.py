"""DuckDB reference queries for the jobs that score with a threshold selected during evaluation."""

from cardsieve.plans.evaluation_sql import EVALUATE_SAVED_MODELS
from cardsieve.plans.serving_sql import SCORE_REQUESTS_BATCH
from cardsieve.schema import SERVICE_THRESHOLD

SCORE_WITH_CHOSEN_THRESHOLD = f"""
    select request_id, received_at, status, probability, threshold, (probability >= threshold)::int as prediction
    from (select *, (select coalesce(max(threshold), {SERVICE_THRESHOLD}) from ({EVALUATE_SAVED_MODELS})) as threshold
          from ({SCORE_REQUESTS_BATCH}))"""
