"""DuckDB reference queries for the scoring jobs."""

from cardsieve.plans.shared_sql import (
    RESPONSE_CTES,
    DERIVED_COLUMNS_SQL,
    HISTORY_CTES,
    HOLDOUT_CTES,
    REQUEST_CTES,
    STATUS_COLUMN_SQL,
    build_scoring_ctes,
    build_query,
)
from cardsieve.schema import INPUT_COLUMNS, RECORD_KEYS

SCORE_REQUESTS_BATCH = build_query(
    RESPONSE_CTES,
    "select request_id, received_at, status, probability, prediction from answers",
)

REJECTED_REQUESTS = build_query(
    REQUEST_CTES,
    """
    select request_id, merchant_id, received_at, if(record is null, 'not_an_object', 'bad_fields') as reason,
           if(record is null, null, faults) as bad_fields
    from requests where faults != ''""",
)

UPSERT_LATEST_DECISIONS = build_query(
    RESPONSE_CTES,
    """
    select request_id, min(received_at) over (partition by request_id) as first_received_at, received_at,
           status, probability, prediction
    from answers qualify row_number() over (partition by request_id order by received_at desc, payload desc) = 1""",
)

SCORE_WITH_ALL_MODELS = build_query(
    HOLDOUT_CTES,
    build_scoring_ctes("holdout_complete", every_model=True),
    """
    select txn_id, model_name, is_fraud, probability, (probability > 0.5)::int as prediction
    from probabilities join holdout using (txn_id)""",
)

BACKFILL_TRANSACTION_SCORES = build_query(
    HISTORY_CTES,
    build_scoring_ctes("history_complete"),
    f"select txn_id, day_no, {STATUS_COLUMN_SQL}, probability, prediction from history left join decisions using (txn_id)",
)

_PIVOTED_INPUTS = ", ".join(
    f"max(number) filter (name = '{key}') as {name}"
    for key, name in zip(RECORD_KEYS, INPUT_COLUMNS)
)

SCORE_CSV_EXPORTS = build_query(
    rf"""
    fields as (
        select line_id, file_name, position, width,
               regexp_replace(trim(piece, ' ' || chr(9) || chr(13)), '(?s)^"(.*)"$', '\1') as text,
               if(regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  and isfinite(try_cast(text as double)), try_cast(text as double), null) as number
        from (select *, unnest(pieces) as piece, generate_subscripts(pieces, 1) as position, len(pieces) as width
              from (select line_id, file_name,
                           string_split(if(line_no = 1, regexp_replace(line_text, '^' || chr(65279), ''), line_text),
                                        ',') as pieces
                    from csv_lines))),
    names as (
        select file_name, width, text as name, min(position) as position from fields
        where line_id in (select min(line_id) from csv_lines where line_no = 1 group by file_name) group by all),
    accepted as (select file_name from names where name in {RECORD_KEYS} group by all having count(*) = {len(INPUT_COLUMNS)}),
    complete as (
        select *, {DERIVED_COLUMNS_SQL}
        from (select line_id, {_PIVOTED_INPUTS},
                     max(number) filter (name = 'Class' and number in (0, 1))::int as is_fraud
              from fields join names using (file_name, width, position) group by line_id
              having count(number) filter (name in {RECORD_KEYS}) = {len(INPUT_COLUMNS)})
        where amount > -1)""",
    build_scoring_ctes("complete", "line_id"),
    """
    select line_id, file_name,
           case when file_name not in (from accepted) then 'bad_header'
                when probability is null then 'rejected' else 'scored' end as status,
           time_s, amount, is_fraud, probability, prediction
    from csv_lines left join complete using (line_id) left join decisions using (line_id)
    where line_no != 1 and trim(line_text, ' ' || chr(9) || chr(13)) != ''
    """,
)
