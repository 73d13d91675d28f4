select customer_key, total_sales, rank() over by_spend as spend_rank,
       dense_rank() over by_spend as spend_dense_rank,
       (sum(total_sales) over by_spend)::decimal(22, 2) as cumulative_sales
from (
    select customer_key, coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales
    from transaction_ft join customer_dt using (customer_key)
    group by customer_key
)
window by_spend as (order by total_sales desc)
