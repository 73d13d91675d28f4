select director, title,
       sum(total_price)::decimal(22, 2) as total_sales,
       rank() over (partition by director order by sum(total_price) desc nulls first) as movie_rank
from transaction_ft join date_dt using (date_key) join customer_dt using (customer_key)
     join movie_dt using (movie_key)
where full_date < make_date(year(dob) + 40, month(dob), 1) + (day(dob) - 1)::int
group by director, title
