"""DuckDB reference queries for the corpus jobs whose output can be fully expressed in SQL."""

_WORDS = r"""
    regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
    with windows as (
        select distinct item_id, words[start] as word, words[start : start + 9] as phrase
        from (select *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) as start
              from (select item_id, {_WORDS} as words from benchmark) where len(words) > 0)),
    texts as (select doc_id, {_WORDS} as words from documents),
    places as (
        select *, list(word) over (partition by doc_id order by place rows between current row and 9 following) as ahead
        from (select doc_id, unnest(words) as word, generate_subscripts(words, 1) as place from texts)),
    hits as (
        select doc_id, count(distinct hit) as n_hit, list_sort(list_distinct(list(item_id::varchar))) as items
        from (select doc_id, item_id, unnest(range(place, place + len(phrase))) as hit
              from places join windows using (word) where ahead[: len(phrase)] = phrase)
        group by doc_id)
    select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(len(items), 0) as n_items,
           sha256(coalesce(array_to_string(items, ','), '')) as items_sha256, n_hit is not null as contaminated
    from texts left join hits using (doc_id)"""
