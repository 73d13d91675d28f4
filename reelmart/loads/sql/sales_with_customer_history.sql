select transaction_id, full_date, total_price, account.customer_id,
       coalesce(version_no, 0) as version_no,
       if(version_no is null, account.name, version.name) as name,
       if(version_no is null, account.dob, version.dob) as dob,
       if(version_no is null, account.address, version.address) as address,
       if(version_no is null, account.gender, version.gender) as gender
from transaction_ft join date_dt using (date_key) join customer_dt account using (customer_key)
     left join {loads/customer_dim_history} version
         on version.customer_id = account.customer_id
            and valid_from::date <= full_date and (is_current or valid_to::date > full_date)
