select city, cinema_name, sum(sale.tickets_sold)::bigint as tickets_sold,
       dense_rank() over most_tickets as cinema_rank
from transaction_ft sale join date_dt using (date_key) join cinema_dt using (cinema_key)
where year(full_date) between 2014 and 2018
group by city, cinema_name
window most_tickets as (partition by city order by sum(sale.tickets_sold) desc nulls first)
qualify cinema_rank <= 5
