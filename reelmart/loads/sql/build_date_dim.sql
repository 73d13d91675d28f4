select date_key, strftime(full_date, '%Y%m%d')::int as date_id, full_date,
       day(full_date)::int as day, month(full_date)::int as month,
       monthname(full_date) as month_name, year(full_date)::int as year,
       weekofyear(full_date)::int as week_of_year,
       date_trunc('week', full_date)::date as week_start_date,
       yearweek(full_date)::int as year_week,
       left(dayname(full_date), 3) as day_of_week, isodow(full_date) in (6, 7) as is_weekend
from date_dt
