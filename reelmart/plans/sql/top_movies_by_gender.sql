select gender, title, sum(sale.tickets_sold)::bigint as tickets_sold,
       dense_rank() over most_tickets as movie_rank
from transaction_ft sale join date_dt using (date_key) join customer_dt using (customer_key)
     join movie_dt using (movie_key)
where year(full_date) = 2018 and gender in ('M', 'F')
group by gender, title
window most_tickets as (partition by gender order by sum(sale.tickets_sold) desc nulls first)
qualify movie_rank <= 10
