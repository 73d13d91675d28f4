with latest as (
    select distinct on (customer_id) customer_id, struct_pack(name, dob, address, gender) as sent
    from customer_feed
    where customer_id is not null
    order by customer_id, changed_at desc nulls last, change_id desc
),
paired as (
    select *, coalesce(sent, held) as merged
    from (
        select customer_key, customer_id, struct_pack(name, dob, address, gender) as held
        from customer_dt
    ) full join latest using (customer_id)
)
select coalesce(
           customer_key,
           coalesce(max(customer_key) over (), 0)
               + row_number() over (partition by customer_key order by customer_id)
       ) as customer_key,
       customer_id, merged.name, merged.dob, merged.address, merged.gender,
       case when held is null then 'inserted'
            when merged is distinct from held then 'updated'
            else 'kept'
       end as outcome
from paired
