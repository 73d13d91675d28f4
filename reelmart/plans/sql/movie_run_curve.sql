select *,
       (sum(week_sales) over (partition by genre order by run_week))::decimal(22, 2)
           as cumulative_sales,
       cumulative_sales::double / nullif(sum(week_sales) over (partition by genre), 0)
           as cumulative_share
from (
    select genre,
           if(full_date < release_date, 0, (full_date - release_date) // 7 + 1)::int as run_week,
           count(distinct movie_key) as movies,
           coalesce(sum(total_price), 0)::decimal(22, 2) as week_sales
    from transaction_ft join date_dt using (date_key) join movie_dt using (movie_key)
    where release_date is not null
    group by 1, 2
)
