select customer_key, customer_id, name, dob, replace(address, chr(10), ', ') as address, gender,
       case when days >= 51 * 365 then '51+'
            when days >= 41 * 365 then '41-50'
            when days >= 31 * 365 then '31-40'
            when days >= 21 * 365 then '21-30'
            when days is not null then '0-20'
       end as age_group
from (select *, date '2026-12-31' - dob as days from customer_dt)
