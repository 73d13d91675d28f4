with ids (table_name, id, price) as (
    select 'date_dt', date_key, null from date_dt
    union all select 'customer_dt', customer_key, null from customer_dt
    union all select 'movie_dt', movie_key, null from movie_dt
    union all select 'cinema_dt', cinema_key, null from cinema_dt
    union all select 'promotion_dt', promotion_key, null from promotion_dt
    union all select 'showing_dt', showing_key, null from showing_dt
    union all select 'transaction_ft', transaction_id, total_price from transaction_ft
)
select table_name, count(id) as stored_rows, count(distinct id) as distinct_ids,
       coalesce(sum(id), 0)::decimal(38, 0) as id_sum,
       if(table_name = 'transaction_ft', coalesce(sum(price), 0), null)::decimal(22, 2)
           as total_sales
from unnest(['date_dt', 'customer_dt', 'movie_dt', 'cinema_dt', 'promotion_dt', 'showing_dt',
             'transaction_ft']) star (table_name)
     left join ids using (table_name)
group by table_name
