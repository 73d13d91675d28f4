-- Every line of bulk text with its fields and its first fault, if it has one.
select line_id, batch_id, raw_line, fields,
       case when len(fields) is distinct from 12 then 'field_count'
            else [
                names[n] for n in generate_series(1, 12) if not case
                    when fields[n] = '\N' then names[n] <> 'transaction_id'
                    when names[n] in ('paymethod', 'browser') then true
                    when names[n] = 'is_online' then fields[n] in ('t', 'f')
                    when names[n] = 'total_price'
                        then regexp_full_match(fields[n], '-?0*[0-9]{1,10}(\.[0-9][0-9]?)?')
                    when not regexp_full_match(fields[n], '-?[0-9]+') then false
                    when names[n] = 'tickets_sold' then try_cast(fields[n] as int) is not null
                    else try_cast(fields[n] as bigint) is not null
                end
            ][1]
       end as reason
from (
    select *, string_split(raw_line, chr(9)) as fields,
           ['date_key', 'customer_key', 'movie_key', 'cinema_key', 'promotion_key', 'showing_key',
            'transaction_id', 'paymethod', 'is_online', 'browser', 'tickets_sold', 'total_price']
               as names
    from fact_text_lines
)
