-- Twelve times a mean of up to four amounts is exact, so ties are real ties.
with averaged as (
    select *, avg(week_sales) over recent as ma_4week,
           sum(week_sales) over recent * (12 // nullif(count(week_sales) over recent, 0)) as exact
    from (
        select movie_key, yearweek(full_date)::int as year_week,
               sum(total_price)::decimal(22, 2) as week_sales
        from transaction_ft join date_dt using (date_key) join movie_dt using (movie_key)
        group by 1, 2
    )
    window recent as (partition by movie_key order by year_week rows 3 preceding)
)
select * exclude (exact),
       exact is not null and row_number() over best_first = 1 as is_peak
from averaged
window best_first as (partition by movie_key order by exact desc nulls last, year_week)
