"""DuckDB reference queries for the duplicate detection and deduplication jobs."""

from cardsieve.plans.shared_sql import (
    DATA_COLUMNS_SQL,
    HISTORY_CTES,
    HOLDOUT_CTES,
    INPUT_COLUMNS_SQL,
    build_query,
)
from cardsieve.schema import DATA_COLUMNS

_DUPLICATE_GROUPS = f"""{HISTORY_CTES},
    members as (
        select *, min(txn_id) over copies as first_txn_id, count(*) over copies as copy_count
        from history window copies as (partition by {DATA_COLUMNS_SQL}))"""

DUPLICATE_ROWS = build_query(
    _DUPLICATE_GROUPS,
    "select txn_id, first_txn_id, copy_count from members where copy_count > 1",
)

FIRST_DUPLICATE_ROWS = build_query(
    _DUPLICATE_GROUPS,
    f"""
    select row_number() over (order by {DATA_COLUMNS_SQL}, txn_id)::int as position, txn_id, {DATA_COLUMNS_SQL}
    from members where copy_count > 1 qualify position <= 10""",
)

DROP_DUPLICATE_ROWS = build_query(
    _DUPLICATE_GROUPS,
    f"select txn_id, merchant_id, {DATA_COLUMNS_SQL}, copy_count from members where txn_id = first_txn_id",
)

CONFLICTING_LABELS = build_query(
    HISTORY_CTES,
    f"""
    select min(txn_id) as first_txn_id, min(txn_id) filter (is_fraud = 1) as first_fraud_txn_id,
           count(*) filter (is_fraud = 0) as n_legit, count(*) filter (is_fraud = 1) as n_fraud
    from history where is_fraud is not null group by {INPUT_COLUMNS_SQL} having count(distinct is_fraud) = 2""",
)

TRAIN_TEST_LEAK_CHECK = build_query(
    HISTORY_CTES,
    HOLDOUT_CTES,
    f"""
    select holdout.txn_id, holdout.is_fraud, count(*) as train_copies, min(history.txn_id) as first_train_txn_id
    from holdout join history on {" and ".join(f"holdout.{c} is not distinct from history.{c}" for c in DATA_COLUMNS)}
    group by all""",
)
