with totals (report, row_count, total) as (
    select 'cinema_sales_rank', count(*), sum(total_sales)::double
    from {plans/cinema_sales_rank}
    union all
    select 'director_movie_rank', count(*), sum(total_sales)::double
    from {plans/director_movie_rank}
    union all
    select 'city_browser_rank', count(*), sum(txn_count)::double
    from {plans/city_browser_rank}
    union all
    select 'top_movies_by_gender', count(*), sum(tickets_sold)::double
    from {plans/top_movies_by_gender}
    union all
    select 'top_cinemas_by_city', count(*), sum(tickets_sold)::double
    from {plans/top_cinemas_by_city}
    union all
    select 'weekly_sales_moving_avg', count(*), sum(ma_8week)::double
    from {plans/weekly_sales_moving_avg}
    union all
    select 'top_moving_avg_weeks', count(*), sum(ma_4week)::double
    from {plans/top_moving_avg_weeks}
    union all
    select 'city_peak_moving_avg', count(*), sum(max_4week_ma)::double
    from {plans/city_peak_moving_avg}
)
select report, row_count, coalesce(total, 0) as measure_total from totals
