select yearweek(monday)::int as year_week, monday as week_start_date,
       sum(total_price)::decimal(22, 2) as week_sales,
       avg(sum(total_price)) over (order by monday rows 7 preceding) as ma_8week
from transaction_ft
     join (select *, date_trunc('week', full_date)::date as monday from date_dt) using (date_key)
where year(full_date) = 2018
group by monday
