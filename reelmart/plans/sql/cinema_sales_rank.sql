select city, cinema_name,
       sum(total_price)::decimal(22, 2) as total_sales,
       rank() over (partition by city order by sum(total_price) desc nulls first) as cinema_rank
from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
where year(full_date) = 2018
group by city, cinema_name
