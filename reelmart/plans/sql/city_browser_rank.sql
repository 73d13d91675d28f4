select city, browser, count(*) as txn_count,
       rank() over (partition by city order by count(*) desc) as browser_rank
from transaction_ft join cinema_dt using (cinema_key)
where is_online and browser is not null
group by city, browser
