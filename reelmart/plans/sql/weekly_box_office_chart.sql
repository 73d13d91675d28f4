with ranked as (
    select *,
           dense_rank() over (partition by week_start_date order by week_sales desc) as chart_rank
    from (
        select date_trunc('week', full_date)::date as week_start_date, title,
               coalesce(sum(total_price), 0)::decimal(22, 2) as week_sales
        from transaction_ft join date_dt using (date_key) join movie_dt using (movie_key)
        group by 1, 2
    )
)
select chart.*, earlier.chart_rank as previous_rank,
       row_number() over (partition by chart.title order by chart.week_start_date) as weeks_on_chart
from ranked chart left join ranked earlier
     on earlier.week_start_date = chart.week_start_date - 7
        and earlier.title is not distinct from chart.title
where chart.chart_rank <= 10
