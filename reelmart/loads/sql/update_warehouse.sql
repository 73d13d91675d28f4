with days as materialized {loads/extend_date_dim},
accounts as materialized {loads/upsert_customer_dim},
members as materialized {loads/add_dimension_members},
merged as materialized {loads/merge_fact_corrections},
cinemas as materialized (
    select member_key as cinema_key, member_id as cinema_id,
           coalesce(cinema_name, 'Cinema ' || member_id) as cinema_name
    from members left join cinema_dt on cinema_key = member_key
    where table_name = 'cinema_dt'
)
from (
    with date_dt as (from days),
    customer_dt as (from accounts),
    cinema_dt as (from cinemas),
    movie_dt (movie_key, movie_id) as (
        select member_key, member_id from members where table_name = 'movie_dt'
    ),
    promotion_dt (promotion_key, promotion_id) as (
        select member_key, member_id from members where table_name = 'promotion_dt'
    ),
    showing_dt (showing_key, showing_id) as (
        select member_key, member_id from members where table_name = 'showing_dt'
    ),
    facts as (
        from merged
        union all by name
        select * replace (
            transaction_id - 9999999 + (select coalesce(max(transaction_id), 9999999) from merged)
                as transaction_id
        )
        from {loads/load_transaction_fact}
    )
    select transaction_id, purchase_id, date_key, customer_key, movie_key, cinema_key,
           promotion_key, showing_key, paymethod, is_online, browser, tickets_sold, total_price,
           full_date, customer_id, gender, age_group, movie_id, cinema_name
    from facts left join date_dt using (date_key)
         left join {loads/load_customer_dim} using (customer_key)
         left join movie_dt using (movie_key)
         left join cinema_dt using (cinema_key)
)
