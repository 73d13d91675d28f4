with visits as (
    select customer_key, full_date, count(*) as sales, sum(total_price) as spent,
           full_date - lag(full_date) over (partition by customer_key order by full_date) as pause
    from transaction_ft join date_dt using (date_key)
    where customer_key is not null
    group by customer_key, full_date
)
select customer_key, min(full_date) as first_date, max(full_date) as last_date,
       sum(sales)::bigint as txn_count, coalesce(sum(spent), 0)::decimal(22, 2) as total_sales
from (
    select *,
           count(*) filter (pause > 30) over (partition by customer_key order by full_date) as spell
    from visits
)
group by customer_key, spell
