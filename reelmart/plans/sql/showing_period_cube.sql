select coalesce(slot, 'All') as period, coalesce(kind_of_day, 'All') as day_type,
       coalesce(hall, 'All') as hall_size, count(*) as txn_count,
       coalesce(sum(tickets_sold), 0)::bigint as tickets_sold,
       coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales
from (
    select coalesce(period, 'Unknown') as slot,
           if(isodow(full_date) > 5, 'Weekend', 'Weekday') as kind_of_day,
           coalesce(hall_size, 'Unknown') as hall, tickets_sold, total_price
    from transaction_ft join date_dt using (date_key)
         join {loads/load_cinema_dim} using (cinema_key)
         join {loads/load_showing_dim} using (showing_key)
)
group by cube (slot, kind_of_day, hall)
having count(*) > 0
