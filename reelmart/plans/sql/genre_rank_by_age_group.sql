with aged as (
    select genre, customer_key, total_price,
           year(full_date) - year(dob)
               - (strftime(full_date, '%m%d') < strftime(dob, '%m%d'))::int as years
    from transaction_ft join date_dt using (date_key) join customer_dt using (customer_key)
         join movie_dt using (movie_key)
)
select *, rank() over (partition by age_group order by total_sales desc) as genre_rank
from (
    select case when years > 50 then '51+' when years > 40 then '41-50' when years > 30 then '31-40'
                when years > 20 then '21-30' when years is not null then '0-20'
           end as age_group,
           genre, coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales,
           count(distinct customer_key) as customers
    from aged
    group by 1, 2
)
