select year(full_date)::int as sale_year,
       case grouping(state, city, cinema_name)
           when 0 then 'cinema' when 1 then 'city' when 3 then 'state' else 'chain'
       end as area_level,
       state, city, cinema_name, count(*) as txn_count,
       coalesce(sum(tickets_sold), 0)::bigint as tickets_sold,
       coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales,
       count(distinct customer_key) as customers
from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
group by sale_year, rollup (state, city, cinema_name)
