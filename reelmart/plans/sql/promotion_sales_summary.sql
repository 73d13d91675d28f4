with summary as (
    select year(full_date)::int as sale_year,
           case when promotion_key is null then 'unpromoted'
                when promotion_id is null then 'unknown'
                else 'promoted'
           end as promotion_status,
           promotion_type, count(*) as txn_count,
           coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales,
           (coalesce(sum(total_price * discount), 0) * 0.01)::decimal(28, 6) as discount_value,
           avg(tickets_sold) as avg_tickets
    from transaction_ft join date_dt using (date_key) left join promotion_dt using (promotion_key)
    group by 1, 2, 3
)
select summary.*, summary.avg_tickets / nullif(plain.avg_tickets, 0) as ticket_lift
from summary left join summary plain
     on plain.sale_year = summary.sale_year and plain.promotion_status = 'unpromoted'
