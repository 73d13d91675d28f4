select city, max(average) as max_4week_ma
from (
    select city,
           avg(sum(total_price)) over (
               partition by city order by yearweek(full_date) rows 3 preceding
           ) as average
    from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
    where year(full_date) between 2010 and 2018
    group by city, yearweek(full_date)
)
group by city
