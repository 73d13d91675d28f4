select city, yearweek(full_date)::int as year_week,
       date_trunc('week', full_date)::date as week_start_date,
       count(*) as txn_count, sum(total_price)::decimal(22, 2) as week_sales,
       case when max(loaded_at) < timestamp '2018-07-01' then 'kept'
            when min(loaded_at) >= timestamp '2018-07-01' then 'inserted'
            else 'updated'
       end as outcome
from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
group by 1, 2, 3
