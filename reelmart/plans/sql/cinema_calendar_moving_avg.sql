with sales as (
    select cinema_key, date_trunc('week', full_date)::date as week_start_date, transaction_id,
           total_price
    from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
),
weeks as (
    select cinema_key,
           unnest(generate_series(min(week_start_date), max(week_start_date), interval 7 day))::date
               as week_start_date
    from sales
    group by cinema_key
)
select *,
       avg(week_sales) over (partition by cinema_key order by week_start_date rows 7 preceding)
           as ma_8week
from (
    select cinema_key, week_start_date, count(transaction_id) as txn_count,
           coalesce(sum(total_price), 0)::decimal(22, 2) as week_sales
    from weeks left join sales using (cinema_key, week_start_date)
    group by cinema_key, week_start_date
)
