select *,
       dense_rank() over (partition by sale_year, city order by tickets_sold desc nulls first)
           as cinema_rank
from (
    select year(full_date)::int as sale_year, city, cinema_name,
           sum(tickets_sold)::bigint as tickets_sold
    from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
    group by 1, 2, 3
)
qualify cinema_rank <= 5
