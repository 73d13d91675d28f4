with recursive people as (
    select customer_key, customer_id, nullif(lower(trim(name, ' ')), '') as name, dob,
           nullif(lower(trim(address, ' ')), '') as address
    from customer_dt
),
links (one, other) as (
    select a.customer_key, b.customer_key from people a join people b using (customer_id)
    union select a.customer_key, b.customer_key from people a join people b using (name, dob)
    union select a.customer_key, b.customer_key from people a join people b using (name, address)
    union select a.customer_key, b.customer_key from people a join people b using (dob, address)
),
reachable (customer_key, relative) as (
    select customer_key, customer_key from people
    union
    select customer_key, other from reachable join links on one = relative
)
select customer_key, min(relative) as group_key, count(*) as group_size,
       coalesce(sum(sales), 0)::decimal(22, 2) as group_sales
from reachable left join (
    select customer_key as relative, sum(total_price) as sales from transaction_ft group by 1
) using (relative)
group by customer_key
