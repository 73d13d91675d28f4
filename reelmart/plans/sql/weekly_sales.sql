select state, city, yearweek(full_date)::int as year_week,
       date_trunc('week', full_date)::date as week_start_date,
       sum(total_price)::decimal(22, 2) as week_sales
from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
group by 1, 2, 3, 4
