with sales as (
    select customer_id, full_date, total_price,
           date_trunc('month', min(full_date) over (partition by customer_id))::date as cohort_month
    from transaction_ft join date_dt using (date_key) join customer_dt using (customer_key)
),
cohorts as (
    select cohort_month, count(distinct customer_id) as cohort_size from sales group by cohort_month
)
select cohort_month, date_diff('month', cohort_month, full_date)::int as months_since,
       count(distinct customer_id) as active_customers, cohort_size,
       count(distinct customer_id) / cohort_size as retention,
       coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales
from sales join cohorts using (cohort_month)
group by cohort_month, months_since, cohort_size
