select *, txn_count / sum(txn_count) over area as txn_share,
       rank() over (area order by txn_count desc) as browser_rank
from (
    select if(grouping(city) = 1, 'state', 'city') as area_level, state, city, browser,
           count(*) as txn_count
    from transaction_ft join cinema_dt using (cinema_key)
    where is_online and browser is not null
    group by state, browser, rollup (city)
)
window area as (partition by area_level, state, city)
