"""DuckDB reference queries for the ingestion jobs."""

from cardsieve.plans.shared_sql import CSV_PARSING_CTES, DATA_COLUMNS_SQL, build_query
from cardsieve.schema import CSV_HEADER

INGEST_TRANSACTION_CSV = build_query(
    CSV_PARSING_CTES,
    f"select line_id, file_name, line_no, status, {DATA_COLUMNS_SQL} from lines where status in ('good', 'bad')",
)

CSV_COLUMN_TYPE_AUDIT = build_query(
    CSV_PARSING_CTES,
    f"""
    select position::int as position, {list(CSV_HEADER)}[position] as column_name,
           count(*) filter (is_mark) as n_missing,
           count(number) filter (regexp_full_match(text, '[+-]?[0-9]+')) as n_integer,
           count(number) - n_integer as n_decimal,
           count(text) - count(number) - n_missing as n_text,
           case when n_text > 0 then 'text' when n_integer > 0 and n_integer = count(text) then 'integer'
                else 'double' end as inferred_type
    from generate_series(1, {len(CSV_HEADER)}) as positions(position) left join fields using (position)
    group by position""",
)
