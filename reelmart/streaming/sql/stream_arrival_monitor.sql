select load_date, count(*) as txn_count, count(*) - count(delay) as undated_rows,
       count(*) filter (delay > 7) as late_rows, max(delay)::int as max_delay_days,
       coalesce(sum(total_price) filter (delay > 7), 0)::decimal(22, 2) as late_sales
from (
    select loaded_at::date as load_date, loaded_at::date - full_date as delay, total_price
    from transaction_ft left join date_dt using (date_key)
)
group by load_date
