select transaction_id, date_key, customer_key, movie_key, cinema_key, promotion_key, showing_key,
       paymethod, is_online, browser, tickets_sold, total_price,
       case when line_id is null then 'kept'
            when bool_or(line_id is null) over (partition by transaction_id) then 'replaced'
            else 'inserted'
       end as outcome
from (from transaction_ft union all by name from {loads/import_fact_text})
qualify row_number() over (partition by transaction_id order by line_id desc nulls last) = 1
