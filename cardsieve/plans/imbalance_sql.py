"""DuckDB reference queries for the class imbalance jobs that do not use random sampling."""

from cardsieve.plans.shared_sql import (
    HISTORY_CTES,
    build_scaled_feature_ctes,
    build_query,
)

CLASS_BALANCE_AND_WEIGHTS = build_query(
    HISTORY_CTES,
    "sizes as (select is_fraud, count(*) as n_rows from history_clean group by all)",
    """
    select *, 100 * n_rows / (select sum(n_rows) from sizes) as percent,
           (select avg(n_rows) from sizes) / n_rows as balanced_weight,
           (select count(*) from history_clean where is_fraud = 0) / n_rows as boost_weight
    from sizes""",
)

SMOTE_NEIGHBOURS = build_query(
    HISTORY_CTES,
    "frauds as (select * from history_clean where is_fraud = 1)",
    build_scaled_feature_ctes("frauds", "txn_id"),
    """
    distances as (
        select own.txn_id, other.txn_id as neighbour_txn_id,
               sqrt(sum((own.value - other.value) ** 2 order by feature)) as distance
        from scaled as own join scaled as other using (feature) where own.txn_id != other.txn_id group by all)""",
    """
    select txn_id, row_number() over (partition by txn_id order by distance, neighbour_txn_id)::int as neighbour_no,
           neighbour_txn_id, distance
    from distances qualify neighbour_no <= 5""",
)
