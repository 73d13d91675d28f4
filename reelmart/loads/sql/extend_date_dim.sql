with wanted as (
    select date '2010-01-01' + n::int as full_date
    from range(date '2030-12-31' - date '2010-01-01' + 1) as days (n)
),
extended as materialized (
    select date_key, full_date, 'kept' as outcome from date_dt
    union all
    select (select coalesce(max(date_key), 0) from date_dt)
               + row_number() over (order by full_date),
           full_date, 'inserted'
    from wanted anti join date_dt using (full_date)
)
select described.*, outcome
from (with date_dt as (from extended) from {loads/build_date_dim}) described
     join extended using (date_key)
