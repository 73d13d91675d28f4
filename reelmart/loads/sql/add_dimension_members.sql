with stored (table_name, member_key, member_id) as (
    select 'movie_dt', movie_key, movie_id from movie_dt
    union all select 'cinema_dt', cinema_key, cinema_id from cinema_dt
    union all select 'promotion_dt', promotion_key, promotion_id from promotion_dt
    union all select 'showing_dt', showing_key, showing_id from showing_dt
),
sent as (
    select distinct unnest(['movie_dt', 'cinema_dt', 'promotion_dt', 'showing_dt']) as table_name,
           unnest([movie_id, cinema_id, promotion_id, showing_id]) as member_id
    from purchase_feed
)
select *, 'kept' as outcome from stored
union all
select table_name,
       coalesce(last_key, 0) + row_number() over (partition by table_name order by member_id),
       member_id, 'inserted'
from sent anti join stored using (table_name, member_id)
     left join (select table_name, max(member_key) as last_key from stored group by 1)
         using (table_name)
where member_id is not null
