with recursive weekly as materialized (
    select cinema_key, week_start_date, week_sales from {plans/cinema_calendar_moving_avg}
),
smoothed as (
    select *, week_sales::double as sales_level, 0::double as sales_trend
    from weekly
    qualify week_start_date = min(week_start_date) over (partition by cinema_key)
    union all
    select weekly.*,
           0.4 * weekly.week_sales::double + 0.6 * (sales_level + sales_trend) as new_level,
           0.1 * (new_level - sales_level) + 0.9 * sales_trend
    from smoothed join weekly
         on weekly.cinema_key = smoothed.cinema_key
            and weekly.week_start_date = smoothed.week_start_date + 7
)
select * from smoothed
