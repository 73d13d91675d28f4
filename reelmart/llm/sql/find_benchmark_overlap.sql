with texts as (
    select doc_id, null as item_id, true as is_document, text from documents
    union all
    select null, cast(item_id as varchar), false, text from benchmark
), words as (
    select * exclude (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from texts
), item_windows as (
    select item_id, least(len(words), 10) as size, unnest(list_transform(
        range(1, len(words) - least(len(words), 10) + 2),
        lambda n: array_to_string(words[n:n + 9], ' '))) as phrase
    from words where not is_document and len(words) > 0
), document_windows as (
    select doc_id, size, unnest(range(1, len(words) - size + 2)) as place, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda n: array_to_string(words[n:n + size - 1], ' '))) as phrase
    from words join (select distinct size from item_windows) on size <= len(words)
    where is_document
), hit_words as (
    select doc_id, item_id, unnest(range(place, place + size)) as word
    from document_windows join item_windows using (size, phrase)
), hits as (
    select doc_id, count(distinct word) as n_hit, count(distinct item_id) as n_items,
        string_agg(distinct item_id, ',' order by item_id) as items
    from hit_words group by doc_id
)
select doc_id, len(words) as n_words, coalesce(n_hit, 0) as n_hit, coalesce(n_items, 0) as n_items,
    sha256(coalesce(items, '')) as items_sha256, n_hit is not null as contaminated
from words left join hits using (doc_id)
where is_document
