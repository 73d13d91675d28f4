select transaction_id, full_date, year(full_date)::int as sale_year,
       customer_id, gender, customer_dt.address as customer_address, title, genre, director,
       cinema_name, city, state, cinema_dt.address as cinema_address, show_time, promotion_type,
       is_online, tickets_sold, total_price
from transaction_ft join date_dt using (date_key) join customer_dt using (customer_key)
     join movie_dt using (movie_key) join cinema_dt using (cinema_key)
     join showing_dt using (showing_key) left join promotion_dt using (promotion_key)
