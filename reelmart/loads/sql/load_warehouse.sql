with sizes (date_rows, customer_rows, movie_rows, cinema_rows, promo_rows, showing_rows, fact_rows)
as (
    from (select count(*) from date_dt)
    positional join (select count(*) from customer_dt)
    positional join (select count(*) from movie_dt)
    positional join (select count(*) from cinema_dt)
    positional join (select count(*) from promotion_dt)
    positional join (select count(*) from showing_dt)
    positional join (select count(*) from transaction_ft)
)
select * from sizes
