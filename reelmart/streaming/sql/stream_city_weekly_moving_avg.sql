select *, avg(week_sales) over (partition by city order by year_week rows 3 preceding) as ma_4week
from (
    select city, yearweek(full_date)::int as year_week,
           sum(total_price)::decimal(22, 2) as week_sales
    from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
    group by 1, 2
)
