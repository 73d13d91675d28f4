with records as (
    select distinct on (customer_id, changed_at) *, row(name, dob, address, gender) as details
    from customer_feed
    where customer_id is not null and changed_at is not null
    order by customer_id, changed_at, change_id desc
),
openers as (
    from records
    qualify details is distinct from
            lag(details) over (partition by customer_id order by changed_at)
)
select customer_id, row_number() over account as version_no, name, dob, address, gender,
       changed_at as valid_from, lead(changed_at) over account as valid_to,
       lead(changed_at) over account is null as is_current
from openers
window account as (partition by customer_id order by changed_at)
