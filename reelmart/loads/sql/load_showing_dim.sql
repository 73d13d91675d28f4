select showing_key, showing_id, show_date, show_time, valid_hour as hour,
       ['Night', 'Morning', 'Afternoon', 'Night'][valid_hour // 6 + 1] as period
from (
    select *,
           if(regexp_full_match(show_time, '([01][0-9]|2[0-3])(:[0-5][0-9]){2}'),
              try_cast(show_time[:2] as int), null) as valid_hour
    from showing_dt
)
