with orphans (key_column, key_value, total_price) as (
    select 'customer_key', customer_key, total_price
    from transaction_ft anti join customer_dt using (customer_key)
    union all
    select 'movie_key', movie_key, total_price
    from transaction_ft anti join movie_dt using (movie_key)
    union all
    select 'cinema_key', cinema_key, total_price
    from transaction_ft anti join cinema_dt using (cinema_key)
    union all
    select 'promotion_key', promotion_key, total_price
    from transaction_ft anti join promotion_dt using (promotion_key)
    union all
    select 'showing_key', showing_key, total_price
    from transaction_ft anti join showing_dt using (showing_key)
)
select key_column, key_value, count(*) as fact_rows,
       coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales
from orphans
where key_value is not null
group by key_column, key_value
