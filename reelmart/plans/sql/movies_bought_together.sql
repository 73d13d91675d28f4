with audience as (
    select movie_key, customer_key, count(*) over (partition by movie_key) as size
    from transaction_ft join customer_dt using (customer_key) join movie_dt using (movie_key)
    where is_online
    group by movie_key, customer_key
)
select one.movie_key, other.movie_key as other_movie_key, count(*) as shared_customers,
       count(*) / (one.size + other.size - count(*)) as overlap_share,
       row_number() over (partition by one.movie_key order by count(*) desc, other.movie_key)
           as pair_rank
from audience one join audience other using (customer_key)
where one.movie_key <> other.movie_key
group by one.movie_key, other.movie_key, one.size, other.size
having count(*) >= 2
qualify pair_rank <= 5
