"""DuckDB reference queries for the profiling jobs."""

from cardsieve.plans.shared_sql import (
    DATA_COLUMNS_SQL,
    HISTORY_CTES,
    QUARTILE_COLUMNS_SQL,
    build_box_plot_ctes,
    cells,
    build_query,
)
from cardsieve.schema import DATA_COLUMNS, INPUT_COLUMNS

_UNPIVOTED = cells("cells", "history", DATA_COLUMNS, "is_fraud", "column_name")
_ROW_COUNT = "(select nullif(count(*), 0) from history)"
_INPUT_NAMES = f"(select unnest({list(INPUT_COLUMNS)}) as column_name)"
_SUBSETS = """
    subsets as (
        select *, 'all' as subset from cells
        union all select *, if(is_fraud = 1, 'fraud', 'legit') from cells where is_fraud is not null)"""
_SUMMARY_STATS = f"""
    described as (
        select column_name, subset, count(value) as n, avg(value) as mean, stddev_samp(value) as std,
               min(value) as min_value, {QUARTILE_COLUMNS_SQL}, max(value) as max_value
        from (select *, unnest(['all', 'legit', 'fraud']) as subset from {_INPUT_NAMES})
        left join subsets using (column_name, subset) group by all)"""
_OUTLIERS = f"""{build_box_plot_ctes("cells", "column_name")},
    outliers as (
        select column_name, q1, q3, lower_bound, upper_bound,
               count(*) filter (value < lower_bound - 1e-9) as n_below,
               count(*) filter (value > upper_bound + 1e-9) as n_above
        from {_INPUT_NAMES} left join bounds using (column_name) left join cells using (column_name) group by all)"""

MISSING_VALUES_BY_COLUMN = build_query(
    HISTORY_CTES,
    _UNPIVOTED,
    f"""
    select column_name, count(*) as missing_count, 100 * count(*) / {_ROW_COUNT} as missing_pct,
           row_number() over (order by count(*) desc, column_name)::int as rank
    from cells where value is null group by column_name""",
)

DESCRIBE_COLUMNS_BY_CLASS = build_query(
    HISTORY_CTES, _UNPIVOTED, _SUBSETS, _SUMMARY_STATS, "select * from described"
)

IQR_OUTLIERS_BY_COLUMN = build_query(
    HISTORY_CTES,
    _UNPIVOTED,
    _OUTLIERS,
    f"select *, 100 * (n_below + n_above) / {_ROW_COUNT} as outlier_pct from outliers",
)

MERCHANT_AMOUNT_OUTLIERS = build_query(
    HISTORY_CTES,
    "amounts as (select merchant_id, amount as value from history)",
    build_box_plot_ctes("amounts", "merchant_id"),
    """
    select txn_id, merchant_id, amount, is_fraud, lower_bound, upper_bound
    from history join bounds using (merchant_id) where amount < lower_bound - 1e-9 or amount > upper_bound + 1e-9""",
)

AMOUNT_BOX_STATS = build_query(
    HISTORY_CTES,
    _UNPIVOTED,
    _SUBSETS,
    "amounts as (select * from subsets where column_name = 'amount')",
    build_box_plot_ctes("amounts", "subset"),
    "select * from boxes",
)

CLASS_HISTOGRAMS = build_query(
    HISTORY_CTES,
    cells("cells", "history", ("amount_log", "time_s"), "is_fraud", "variable"),
    """
    ranges as (
        select variable, is_fraud, count(*) as total, min(value) = max(value) as flat,
               min(value) - if(flat, 0.5, 0) as low, max(value) + if(flat, 0.5, 0) as high, (high - low) / 50 as width
        from cells where is_fraud is not null and value is not null group by variable, is_fraud),
    counts as (
        select variable, is_fraud, if(flat, 25, least(49, floor(50 * (value - low) / (high - low)))) as bin_no,
               count(value) as found
        from cells join ranges using (variable, is_fraud) group by all)""",
    """
    select variable, is_fraud, bin_no::int as bin_no, low + bin_no * width as bin_start, bin_start + width as bin_end,
           coalesce(found, 0) as n, n / (total * width) as density
    from (select *, unnest(range(50)) as bin_no from ranges) left join counts using (variable, is_fraud, bin_no)""",
)

HOURLY_FRAUD_PROFILE = build_query(
    HISTORY_CTES,
    """
    hours as (
        select hour_of_day::int as hour_of_day,
               count(*) filter (is_fraud = 0) as n_legit, count(*) filter (is_fraud = 1) as n_fraud
        from range(24) as clock(hour_of_day) left join history on floor(time_hour) = hour_of_day group by all)""",
    """
    select *, n_legit / nullif(sum(n_legit) over (), 0) as legit_share,
           n_fraud / nullif(sum(n_fraud) over (), 0) as fraud_share,
           n_fraud / nullif(n_legit + n_fraud, 0) as fraud_rate, fraud_share / nullif(legit_share, 0) as lift
    from hours""",
)

DATA_UNDERSTANDING_REPORT = build_query(
    HISTORY_CTES,
    _UNPIVOTED,
    _SUBSETS,
    _SUMMARY_STATS,
    _OUTLIERS,
    f"""
    totals as (
        select count(*) as n, count(*) filter (is_fraud = 0) as legit, count(*) filter (is_fraud = 1) as frauds,
               nullif(count(is_fraud), 0) as labelled,
               count(*) - (select count(*) from (select distinct {DATA_COLUMNS_SQL} from history)) as surplus
        from history),
    sections(section, items, figures) as (
        select * from (
            select 'shape', ['rows', 'columns'], [n, {len(DATA_COLUMNS)}]::double[] from totals
            union all select 'missing', [column_name], [count(*)] from cells where value is null group by column_name
            union all select 'duplicates', ['count', 'percent'], [surplus, 100 * surplus / {_ROW_COUNT}] from totals
            union all select 'class', ['count_0', 'count_1', 'percent_0', 'percent_1'],
                             [legit, frauds, 100 * legit / labelled, 100 * frauds / labelled] from totals
            union all select case subset when 'all' then 'amount' when 'legit' then 'amount_0' else 'amount_1' end,
                             ['count', 'mean', 'std', 'min', 'q1', 'median', 'q3', 'max'],
                             [n, mean, std, min_value, q1, median, q3, max_value]
                      from described where column_name = 'amount'
            union all select 'outliers', ['lower', 'upper', 'count', 'percent'],
                             [lower_bound, upper_bound, n_below + n_above, 100 * (n_below + n_above) / {_ROW_COUNT}]
                      from outliers where column_name = 'amount'))""",
    "select section, unnest(items) as item, unnest(figures) as value from sections",
)
