with sales as (
    select city, date_trunc('week', full_date)::date as monday, total_price
    from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
),
weekly as (
    select city, monday, coalesce(sum(total_price), 0)::decimal(22, 2) as week_sales,
           (week_sales * 100)::hugeint as cents
    from (
        from sales
        union all
        select city, unnest(generate_series(min(monday), max(monday), interval 7 day))::date, null
        from sales
        group by city
    )
    group by city, monday
),
compared as (
    select *, list(cents) over earlier as before, sum(cents) over earlier as total,
           avg(week_sales) over earlier as baseline
    from weekly
    window earlier as (partition by city order by monday rows between 8 preceding and 1 preceding)
)
select city, monday as week_start_date, week_sales, baseline,
       list_stddev_samp(before) / 100 as deviation,
       if(8 * cents > total, 'high', 'low') as direction
from compared
where len(before) = 8
  and 7 * (8 * cents - total) * (8 * cents - total)
      > 9 * list_sum([(8 * week - total) * (8 * week - total) for week in before])
