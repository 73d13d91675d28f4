select customer_key, customer_id, dense_rank() over (order by customer_id) as new_key,
       customer_key = min(customer_key) over (partition by customer_id) as survives,
       count(transaction_id) as fact_rows
from customer_dt left join transaction_ft using (customer_key)
group by customer_key, customer_id
