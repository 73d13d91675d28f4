select transaction_id, customer_key, full_date, row_number() over history as purchase_no,
       (full_date - lag(full_date) over history)::int as days_since_previous,
       avg(total_price) over (history rows 3 preceding) as ma_4purchases
from (select distinct * from transaction_ft) join date_dt using (date_key)
where customer_key is not null
window history as (partition by customer_key order by full_date, transaction_id)
