select *, rank() over (partition by genre order by total_sales desc) as actor_rank
from (
    select genre, actor, count(distinct movie_key) as movies,
           coalesce(sum(total_price), 0)::decimal(22, 2) as total_sales
    from transaction_ft join {plans/movie_actors} using (movie_key)
    group by genre, actor
)
