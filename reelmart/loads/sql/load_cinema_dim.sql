select cinema_key, cinema_id, coalesce(cinema_name, 'Cinema ' || cinema_id) as cinema_name,
       city, state, hall_capacity,
       case when hall_capacity >= 240 then 'Large'
            when hall_capacity >= 140 then 'Mid'
            when hall_capacity is not null then 'Small'
       end as hall_size,
       address
from cinema_dt
