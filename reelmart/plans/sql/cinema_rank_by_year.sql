with ranked as (
    select *,
           rank() over (partition by city, sale_year order by total_sales desc nulls first)
               as cinema_rank
    from (
        select city, cinema_name, year(full_date)::int as sale_year,
               sum(total_price)::decimal(22, 2) as total_sales
        from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
        group by 1, 2, 3
    )
)
select later.*, earlier.cinema_rank as previous_rank,
       later.total_sales::double / nullif(earlier.total_sales, 0) as sales_ratio
from ranked later left join ranked earlier
     on earlier.sale_year = later.sale_year - 1
        and earlier.city is not distinct from later.city
        and earlier.cinema_name is not distinct from later.cinema_name
