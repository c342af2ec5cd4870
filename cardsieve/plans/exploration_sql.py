"""DuckDB reference queries for the exploratory analysis jobs."""

from cardsieve.plans.shared_sql import (
    CLASS_COMPARISON_CTES,
    HISTORY_CTES,
    build_box_plot_ctes,
    cells,
    build_query,
)
from cardsieve.schema import DATA_COLUMNS, INPUT_COLUMNS

_RANKED = f"""{CLASS_COMPARISON_CTES},
    ranked as (
        select *,
               if(separation is null, null, row_number() over (order by separation desc, column_name))::int
                   as separation_rank,
               if(label_corr is null, null, row_number() over (order by abs(label_corr) desc, column_name))::int
                   as corr_rank
        from (select unnest({list(INPUT_COLUMNS)}) as column_name) left join contrast using (column_name))"""

TOP_SEPARATING_FEATURES = build_query(
    _RANKED,
    "select column_name as feature, separation, separation_rank as rank from ranked where rank <= 10",
)

TOP_LABEL_CORRELATIONS = build_query(
    _RANKED,
    "select column_name, label_corr as corr, corr_rank as rank from ranked where rank <= 10",
)

TOP_FEATURE_BOX_STATS = build_query(
    _RANKED,
    """
    leaders as (
        select column_name as feature, is_fraud, separation_rank as rank, value
        from inputs join ranked using (column_name) where rank <= 6 and is_fraud is not null)""",
    build_box_plot_ctes("leaders", "feature, is_fraud, rank"),
    "select * from boxes",
)

CORRELATION_MATRIX = build_query(
    HISTORY_CTES,
    cells("firsts", "history", DATA_COLUMNS, "*", "column_a"),
    cells(
        "pairs", "firsts", DATA_COLUMNS, "column_a, firsts.value as other", "column_b"
    ),
    f"""
    select column_a, column_b, count(value + other) as n_rows, nullif(corr(value, other), 'nan') as corr
    from (select *, unnest({list(DATA_COLUMNS)}) as column_b from (select unnest({list(DATA_COLUMNS)}) as column_a))
    left join pairs using (column_a, column_b) group by all""",
)

EXPLORATORY_REPORT = build_query(
    _RANKED,
    """
    select column_name, mean_legit, mean_fraud, std, separation, separation_rank, label_corr, corr_rank,
           coalesce(separation_rank <= 10 and corr_rank <= 10, false) as in_both_top_ten
    from ranked""",
)
