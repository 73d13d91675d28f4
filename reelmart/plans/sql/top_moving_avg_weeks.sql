-- Twelve times a mean of up to four amounts is exact, so ties are real ties.
select yearweek(monday)::int as year_week, monday as week_start_date, total / weeks as ma_4week
from (
    select monday, sum(sum(total_price)) over recent as total,
           nullif(count(sum(total_price)) over recent, 0) as weeks
    from transaction_ft
         join (select *, date_trunc('week', full_date)::date as monday from date_dt)
             using (date_key)
    where year(full_date) = 2018
    group by monday
    window recent as (order by monday rows 3 preceding)
)
order by total * (12 // weeks) desc nulls first, monday
limit 3
