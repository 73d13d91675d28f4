with ids as (
    select transaction_id as id, count(*) as copies,
           lead(transaction_id) over (order by transaction_id) as next_id
    from transaction_ft
    group by transaction_id
)
select id + 1 as first_id, next_id - 1 as last_id, 'missing' as kind, next_id - id - 1 as id_count,
       0::bigint as extra_rows
from ids
where next_id - 1 > id
union all
select min(id), max(id), 'repeated', count(*), sum(copies - 1)::bigint
from (select *, id::hugeint - row_number() over (order by id) as run from ids where copies > 1)
group by run
