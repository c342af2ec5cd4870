"""DuckDB reference queries for the feature engineering and scaling jobs."""

from cardsieve.plans.shared_sql import (
    FEATURE_COLUMNS_SQL,
    HISTORY_CTES,
    HOLDOUT_CTES,
    QUARTILE_COLUMNS_SQL,
    cells,
    build_scaled_feature_ctes,
    build_query,
)
from cardsieve.schema import FEATURE_COLUMNS

_SCALER = f"""{HISTORY_CTES}, {cells("train_cells", "history_clean", FEATURE_COLUMNS, "txn_id, is_fraud")},
    scaler as (
        select feature, list_position({list(FEATURE_COLUMNS)}, feature) as position, q1, median as center, q3,
               coalesce(nullif(q3 - q1, 0), 1) as spread
        from (select feature, {QUARTILE_COLUMNS_SQL} from train_cells group by all))"""
_AS_COLUMNS = ", ".join(
    f"max(value) filter (feature = '{name}') as {name}" for name in FEATURE_COLUMNS
)

ENGINEER_FEATURES = build_query(
    HISTORY_CTES, f"select txn_id, is_fraud, {FEATURE_COLUMNS_SQL} from history"
)

FIT_ROBUST_SCALER = build_query(_SCALER, "select * from scaler")

APPLY_SAVED_SCALER = build_query(
    HOLDOUT_CTES,
    build_scaled_feature_ctes("holdout_complete", "txn_id, is_fraud"),
    f"select txn_id, is_fraud, {_AS_COLUMNS} from scaled group by all",
)

BUILD_FEATURE_TABLES = build_query(
    _SCALER,
    HOLDOUT_CTES,
    cells("test_cells", "holdout_clean", FEATURE_COLUMNS, "txn_id, is_fraud"),
    """
    scaled as (
        select side, txn_id, is_fraud, feature, (value - center) / spread as value
        from (select 'train' as side, * from train_cells union all select 'test', * from test_cells)
        join scaler using (feature))""",
    f"select side, txn_id, is_fraud, {_AS_COLUMNS} from scaled group by all",
)
