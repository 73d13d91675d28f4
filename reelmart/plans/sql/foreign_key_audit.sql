with uses as (
    from transaction_ft unpivot include nulls (
        key_value for key_column in (
            date_key, customer_key, movie_key, cinema_key, promotion_key, showing_key
        )
    )
),
known (key_column, key_value, is_known) as (
    select 'date_key', date_key, true from date_dt
    union all select 'customer_key', customer_key, true from customer_dt
    union all select 'movie_key', movie_key, true from movie_dt
    union all select 'cinema_key', cinema_key, true from cinema_dt
    union all select 'promotion_key', promotion_key, true from promotion_dt
    union all select 'showing_key', showing_key, true from showing_dt
),
judged as (
    select key_column, key_value, total_price,
           case when transaction_id is null then 'unused'
                when key_value is null then 'null'
                when is_known then 'matched'
                else 'orphan'
           end as status
    from uses full join known using (key_column, key_value)
)
select key_column,
       count(*) filter (status = 'matched') as matched_rows,
       count(*) filter (status = 'null') as null_rows,
       count(*) filter (status = 'orphan') as orphan_rows,
       count(distinct key_value) filter (status = 'orphan') as orphan_keys,
       coalesce(sum(total_price) filter (status = 'orphan'), 0)::decimal(22, 2) as orphan_sales,
       count(*) filter (status = 'unused') as unused_keys
from unnest(['date_key', 'customer_key', 'movie_key', 'cinema_key', 'promotion_key', 'showing_key'])
         fact_keys (key_column)
     left join judged using (key_column)
group by key_column
