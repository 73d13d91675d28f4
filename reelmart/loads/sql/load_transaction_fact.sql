with priced as (
    select distinct *,
           (least(greatest(unit_price, 6), 30) * 10000)::hugeint * tickets_sold as cent_hundredths
    from purchase_feed
    where unit_price is not null and tickets_sold is not null
),
in_cents as (
    select *, abs(cent_hundredths) // 100 as whole, abs(cent_hundredths) % 100 as rest,
           sign(cent_hundredths) * (whole + (rest > 50 or (rest = 50 and whole % 2 = 1))::int)
               as cents
    from priced
)
select purchase_id, 9999999 + row_number() over (order by purchase_id) as transaction_id,
       date_key, customer_key, movie_key, cinema_key, promotion_key, showing_key,
       paymethod, is_online, if(is_online, browser, null) as browser, tickets_sold,
       (cents::decimal(20, 0) * 0.01)::decimal(12, 2) as total_price
from in_cents
     join (select full_date as sale_date, min(date_key) as date_key from date_dt group by 1)
         using (sale_date)
     join (select customer_id, min(customer_key) as customer_key from customer_dt group by 1)
         using (customer_id)
     join (select movie_id, min(movie_key) as movie_key from movie_dt group by 1) using (movie_id)
     join (select cinema_id, min(cinema_key) as cinema_key from cinema_dt group by 1)
         using (cinema_id)
     join (select showing_id, min(showing_key) as showing_key from showing_dt group by 1)
         using (showing_id)
     left join (
         select promotion_id, min(promotion_key) as promotion_key from promotion_dt group by 1
     ) using (promotion_id)
where (promotion_id is null or promotion_key is not null) and abs(cents) < 1000000000000
