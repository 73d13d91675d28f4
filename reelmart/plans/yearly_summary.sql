-- A summary of the chain's years, in Spark SQL. It runs when no other script is given.

create or replace temporary view dated_sales as
select transaction_ft.*, full_date, year, month, month_name
from transaction_ft join date_dt using (date_key);

-- name: monthly_sales
select year, month, month_name, count(*) as txn_count, sum(total_price) as total_sales,
       sum(sum(total_price)) over (partition by year order by month) as year_to_date
from dated_sales
group by year, month, month_name;

-- name: sales_by_hall_and_period
select year, hall_size, period, sum(tickets_sold) as tickets_sold, sum(total_price) as total_sales
from dated_sales join cinema_dt using (cinema_key) join showing_dt using (showing_key)
group by year, hall_size, period;

-- name: promotion_uptake
select year, description, count(*) as txn_count, sum(total_price) as total_sales
from dated_sales join promotion_dt using (promotion_key)
group by year, description;

-- Totalling before each join leaves a busy account or a hit movie few rows to bring to it.
-- name: genres_of_young_adults
with visits as (
    select customer_key, full_date, year, movie_key, sum(total_price) as sales
    from dated_sales
    group by customer_key, full_date, year, movie_key
),
young_movie_sales as (
    select year, movie_key, sum(sales) as sales
    from visits join customer_dt using (customer_key)
    where extract(year from age(full_date, dob)) between 18 and 29
    group by year, movie_key
)
select year, genre, sum(sales) as total_sales,
       rank() over (partition by year order by sum(sales) desc) as genre_rank
from young_movie_sales join movie_dt using (movie_key)
group by year, genre;
