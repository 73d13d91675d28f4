select *,
       dense_rank() over (partition by city, sale_year order by tickets_sold desc) as customer_rank
from (
    select city, year(full_date)::int as sale_year, customer_id,
           coalesce(sum(tickets_sold), 0)::bigint as tickets_sold,
           coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales
    from transaction_ft join date_dt using (date_key) join customer_dt using (customer_key)
         join cinema_dt using (cinema_key)
    group by 1, 2, 3
)
qualify customer_rank <= 10
