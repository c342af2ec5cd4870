"""DuckDB reference query for the split-based feature importance of saved models."""

from cardsieve.plans.shared_sql import build_query
from cardsieve.schema import FEATURE_COLUMNS

SAVED_MODEL_IMPORTANCE = build_query(
    f"""
    splits as (
        select *, gain / sum(gain) over (partition by model_name, tree_no) as share
        from model_nodes where feature != 'leaf'),
    features as (
        select model_name, feature, count(gain) as n_splits,
               coalesce(if(kind = 'boosted', avg(gain), sum(share)), 0) as raw
        from (select model_name, kind, unnest({list(FEATURE_COLUMNS)}) as feature from saved_models where kind != 'linear')
        left join splits using (model_name, feature) group by model_name, kind, feature)""",
    """
    select model_name, feature, n_splits, if(raw = 0, 0, raw / sum(raw) over (partition by model_name)) as importance,
           row_number() over (partition by model_name order by raw desc, feature)::int as rank
    from features""",
)
