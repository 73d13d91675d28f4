select cinema_key, year(full_date)::int as sale_year, count(*) as screenings,
       avg(seats) / hall_capacity as avg_occupancy, max(seats) / hall_capacity as peak_occupancy,
       count(*) filter (seats > hall_capacity) as oversold
from (
    select cinema_key, hall_capacity, full_date, coalesce(sum(tickets_sold), 0) as seats
    from (select distinct * from transaction_ft) join date_dt using (date_key)
         join cinema_dt using (cinema_key) join showing_dt using (showing_key)
    where hall_capacity > 0
    group by cinema_key, hall_capacity, full_date, showing_key
)
group by cinema_key, sale_year, hall_capacity
