select *, txn_count / sum(txn_count) over channel as payment_share,
       sum(txn_count) over channel / sum(txn_count) over (partition by city, month_start)
           as channel_share
from (
    select city, date_trunc('month', full_date)::date as month_start, is_online, paymethod,
           count(*) as txn_count, coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales
    from transaction_ft join date_dt using (date_key) join cinema_dt using (cinema_key)
    group by 1, 2, 3, 4
)
window channel as (partition by city, month_start, is_online)
