select transaction_id,
       array_to_string([
           coalesce(
               replace(replace(replace(replace(field, '\', '\\'), chr(9), '\t'), chr(10), '\n'),
                       chr(13), '\r'),
               '\N'
           )
           for field in [
               date_key::varchar, customer_key::varchar, movie_key::varchar, cinema_key::varchar,
               promotion_key::varchar, showing_key::varchar, transaction_id::varchar, paymethod,
               left(is_online::varchar, 1), browser, tickets_sold::varchar,
               regexp_replace(total_price::varchar, '0$', '')
           ]
       ], chr(9)) as raw_line
from transaction_ft
