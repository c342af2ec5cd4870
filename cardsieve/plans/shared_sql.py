"""Common table expressions for the ``*_sql`` modules.

Those modules state in plain DuckDB SQL what the jobs beside them return, with the input tables as views.
They serve as a second, single-machine opinion in the tests; no job runs them.
"""

from cardsieve.schema import (
    CSV_HEADER,
    DATA_COLUMNS,
    FEATURE_COLUMNS,
    INPUT_COLUMNS,
    RECORD_KEYS,
    SERVICE_MODEL,
    SERVICE_THRESHOLD,
)

INPUT_COLUMNS_SQL = ", ".join(INPUT_COLUMNS)
DATA_COLUMNS_SQL = ", ".join(DATA_COLUMNS)
FEATURE_COLUMNS_SQL = ", ".join(FEATURE_COLUMNS)

DERIVED_COLUMNS_SQL = """
    case when amount > -1 then ln(1 + amount) end as amount_log,
    (time_s - 86400 * floor(time_s / 86400)) / 3600 as time_hour"""


def build_query(*parts: str) -> str:
    """Common table expressions followed by a final SELECT."""
    return f"with recursive {','.join(parts[:-1])}\n{parts[-1]}"


def build_payment_ctes(name: str, table: str) -> str:
    """``name`` with missing values as null, ``name_complete`` and ``name_clean``."""
    numbers = ", ".join(
        f"case when isfinite({column}) then {column} end as {column}"
        for column in INPUT_COLUMNS
    )
    return f"""
    {name} as (
        select *, {DERIVED_COLUMNS_SQL}, floor(time_s / 86400)::bigint as day_no
        from (select txn_id, merchant_id, {numbers}, case when is_fraud in (0, 1) then is_fraud end as is_fraud
              from {table})),
    {name}_complete as (
        select * from {name} where amount > -1 and {" and ".join(f"{column} is not null" for column in INPUT_COLUMNS)}),
    {name}_clean as (
        select * from {name}_complete where is_fraud is not null
        qualify txn_id = min(txn_id) over (partition by {DATA_COLUMNS_SQL}))"""


HISTORY_CTES = build_payment_ctes("history", "card_txns")
HOLDOUT_CTES = build_payment_ctes("holdout", "holdout_txns")


def cells(
    name: str, source: str, columns: tuple[str, ...], keep: str, label: str = "feature"
) -> str:
    """One row per row of ``source`` and column, null values included."""
    return f"""
    {name} as (
        select {keep}, unnest({list(columns)}) as {label}, unnest([{", ".join(columns)}]::double[]) as value
        from {source})"""


def build_scaled_feature_ctes(source: str, keep: str) -> str:
    """``scaled``: the features of ``source`` under the saved scaler."""
    return f"""{cells("unscaled", source, FEATURE_COLUMNS, keep)},
    scaled as (
        select {keep}, feature, (value - center) / spread as value from unscaled join saved_scaler using (feature))"""


def build_scoring_ctes(
    source: str, key: str = "txn_id", every_model: bool = False
) -> str:
    """``decisions`` of the model in service for the rows of ``source``, and its or every model's ``probabilities``."""
    wanted = "true" if every_model else f"model_name = '{SERVICE_MODEL}'"
    return f"""
    scaler as (
        select list(center order by place) as centers, list(spread order by place) as spreads
        from (select *, list_position({list(FEATURE_COLUMNS)}, feature) as place from saved_scaler)),
    vectors as materialized (
        select {key}, [(value - centers[place]) / spreads[place] for value, place in [{FEATURE_COLUMNS_SQL}]] as x
        from (select *, (select centers from scaler) as centers, (select spreads from scaler) as spreads
              from {source})),
    nodes as materialized (
        select *, list_position({list(FEATURE_COLUMNS)}, feature) as place,
               dense_rank() over (order by model_name, tree_no) as tree
        from model_nodes where {wanted}),
    walk as (
        select {key}, unnest((select list(distinct tree) from nodes)) as tree, 0 as node_no from vectors
        union all
        select {key}, tree, if(x[place] <= split_at, left_no, right_no)
        from walk join nodes using (tree, node_no) join vectors using ({key}) where left_no >= 0),
    totals as (
        select {key}, model_name, sum(leaf_value) as total, count(*) as trees
        from walk join nodes using (tree, node_no) where left_no < 0 group by all
        union all
        select {key}, model.model_name, list_dot_product(x, model.weights), null
        from (select *, unnest((select list(saved_models) from saved_models where kind = 'linear' and {wanted}))
                        as model
              from vectors)),
    probabilities as (
        select {key}, model_name, if(kind = 'averaged', total / trees, 1 / (1 + exp(-intercept - total))) as probability
        from totals join saved_models using (model_name)),
    decisions as (
        select {key}, probability, (probability >= {SERVICE_THRESHOLD})::int as prediction
        from probabilities where model_name = '{SERVICE_MODEL}')"""


STATUS_COLUMN_SQL = "if(probability is null, 'rejected', 'scored') as status"

VALID_SCORES_CTE = """
    countable as (
        select * from logged_scores where model_name is not null and is_fraud in (0, 1) and isfinite(score))"""


def build_curve_ctes(source: str, keys: str) -> str:
    """``points`` of each group's precision-recall curve, its ``best`` one by F1, and the ``areas`` under its curves."""
    return f"""
    points as (
        select *, tp / (tp + fp) as precision, tp / nullif(p, 0) as recall, 2 * tp / (tp + fp + p) as f1
        from (select *, sum(frauds) over from_top::bigint as tp, sum(legit) over from_top::bigint as fp,
                     sum(frauds) over whole::bigint as p, sum(legit) over whole::bigint as n
              from (select {keys}, score as threshold, sum(is_fraud) as frauds, sum(1 - is_fraud) as legit
                    from {source} group by all)
              window whole as (partition by {keys}), from_top as (partition by {keys} order by threshold desc))),
    best as (select * from points qualify row_number() over (partition by {keys} order by f1 desc, threshold) = 1),
    areas as (
        select {keys}, max(p + n) as n_rows, max(p) as n_fraud,
               sum(frauds * precision) / if(max(p * n) > 0, max(p), null) as pr_auc,
               sum(legit * (tp - frauds / 2)) / nullif(max(p * n), 0) as roc_auc
        from points group by all)"""


LOGGED_CURVE_CTES = f"{VALID_SCORES_CTE}, {build_curve_ctes('countable', 'model_name')}"

MATCHED_SCORE_CTES = f"""{VALID_SCORES_CTE}, {HOLDOUT_CTES},
    matched as (select countable.*, merchant_id, time_s, day_no, amount from countable join holdout using (txn_id))"""

SCORES_WITH_AMOUNT_CTES = f"""{MATCHED_SCORE_CTES},
    priced as (
        select * from matched where amount >= 0
        qualify row_number() over (partition by model_name, txn_id order by score desc, is_fraud desc) = 1)"""


def confusion(source: str, keys: str, flagged: str = "score > 0.5") -> str:
    return f"""
    confusion as (
        select *, (tp + tn) / (tp + fp + fn + tn) as accuracy, if(tp = 0, 0, tp / (tp + fp)) as precision,
               if(tp = 0, 0, tp / (tp + fn)) as recall, if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) as f1
        from (select {keys},
                     count(*) filter ({flagged} and is_fraud = 1) as tp,
                     count(*) filter ({flagged} and is_fraud = 0) as fp,
                     count(*) filter (not {flagged} and is_fraud = 1) as fn,
                     count(*) filter (not {flagged} and is_fraud = 0) as tn
              from {source} group by all))"""


QUARTILE_COLUMNS_SQL = """
    quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.5) as median, quantile_cont(value, 0.75) as q3"""


def build_box_plot_ctes(source: str, keys: str) -> str:
    """``bounds`` of the 1.5 IQR rule for each series of ``source``, and its ``boxes``."""
    return f"""
    bounds as (
        select *, q1 - 1.5 * (q3 - q1) as lower_bound, q3 + 1.5 * (q3 - q1) as upper_bound
        from (select {keys}, count(value) as n, {QUARTILE_COLUMNS_SQL} from {source} group by all)),
    whiskers as (
        select {keys}, n, q1, median, q3,
               least(q1, min(value) filter (value >= lower_bound - 1e-9)) as whisker_low,
               greatest(q3, max(value) filter (value <= upper_bound + 1e-9)) as whisker_high
        from {source} join bounds using ({keys}) where n > 0 group by {keys}, n, q1, median, q3),
    boxes as (
        select whiskers.*, count(*) filter (value < whisker_low or value > whisker_high) as n_fliers
        from whiskers join {source} using ({keys}) group by all)"""


CLASS_COMPARISON_CTES = f"""{HISTORY_CTES}, {cells("inputs", "history", INPUT_COLUMNS, "is_fraud", "column_name")},
    contrast as (
        select *, if(column_name like 'v%', abs(mean_fraud - mean_legit) / nullif(std, 0), null) as separation
        from (select column_name, count(value) as n,
                     count(value) filter (is_fraud = 0) as n_legit, count(value) filter (is_fraud = 1) as n_fraud,
                     favg(value) filter (is_fraud = 0) as mean_legit, favg(value) filter (is_fraud = 1) as mean_fraud,
                     stddev_samp(value) as std, nullif(corr(value, is_fraud), 'nan') as label_corr
              from inputs group by all))"""

CSV_PARSING_CTES = rf"""
    fields as (
        select line_id, position,
               regexp_replace(trim(piece, ' ' || chr(9) || chr(13)), '(?s)^"(.*)"$', '\1') as text,
               text in ('', 'NA', 'N/A', 'NaN', 'nan', 'null', 'NULL') as is_mark,
               if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  and isfinite(try_cast(text as double)), try_cast(text as double), null) as number
        from (select line_id, unnest(pieces) as piece, generate_subscripts(pieces, 1)::int as position
              from (select line_id, string_split(line_text, ',') as pieces from csv_lines where line_no != 1)
              where len(pieces) = {len(CSV_HEADER)})),
    good as (
        select line_id,
               {", ".join(f"max(number) filter (position = {at}) as {name}" for at, name in enumerate(INPUT_COLUMNS, 1))},
               max(number) filter (position = {len(CSV_HEADER)})::int as is_fraud, bool_or(is_mark) as has_mark
        from fields group by line_id
        having bool_and(is_mark or number is not null and (position < {len(CSV_HEADER)} or number in (0, 1)))),
    lines as (
        select *, case when line_no = 1 then 'header'
                       when trim(coalesce(line_text, ''), ' ' || chr(9) || chr(13)) = '' then 'blank'
                       when has_mark is null then 'bad' else 'good' end as status
        from csv_lines left join good using (line_id))"""

_PAYLOAD_NUMERIC_COLUMNS_SQL = ", ".join(
    f"if(json_type(record, {path}) in ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(record ->> {path} as double), null)"
    for path in (f"'$.{key}'" for key in RECORD_KEYS)
)
_PAYLOAD_INVALID_FIELDS_SQL = ", ".join(
    f"if(isfinite({name}){' and amount > -1' * (name == 'amount')}, null, '{key}')"
    for name, key in zip(INPUT_COLUMNS, RECORD_KEYS)
)

REQUEST_CTES = f"""
    requests as materialized (
        select *, row_number() over () as row_no, concat_ws(',', {_PAYLOAD_INVALID_FIELDS_SQL}) as faults
        from (select {_PAYLOAD_NUMERIC_COLUMNS_SQL}, *
              from (select *, if(try(json_type(payload)) = 'OBJECT', payload, null) as record from score_requests)
             ) as numbers({INPUT_COLUMNS_SQL})),
    valid as (select *, {DERIVED_COLUMNS_SQL} from requests where faults = '')"""

RESPONSE_CTES = f"""{REQUEST_CTES}, {build_scoring_ctes("valid", "row_no")},
    answers as (select *, {STATUS_COLUMN_SQL} from requests left join decisions using (row_no))"""
