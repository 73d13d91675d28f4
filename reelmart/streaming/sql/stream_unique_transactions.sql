select distinct transaction_id, full_date, customer_id, gender, city, cinema_name, tickets_sold,
       total_price
from transaction_ft left join date_dt using (date_key) left join customer_dt using (customer_key)
     left join cinema_dt using (cinema_key)
