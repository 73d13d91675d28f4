select distinct transaction_id, broken_rule
from (
    select transaction_id, unnest([
        if(date_key is null or customer_key is null or movie_key is null or cinema_key is null
           or showing_key is null or paymethod is null or is_online is null or tickets_sold is null
           or total_price is null, 'missing_value', null),
        if(is_online and browser is null, 'online_without_browser', null),
        if(not is_online and browser is not null, 'offline_with_browser', null),
        if(is_online and paymethod = 'Cash', 'cash_online', null),
        if(tickets_sold < 1 or tickets_sold > 6, 'tickets_range', null),
        if(tickets_sold > 0 and (total_price < 6 * tickets_sold::bigint
                                 or total_price > 30 * tickets_sold::bigint), 'price_range', null)
    ]) as broken_rule
    from transaction_ft
)
where broken_rule is not null
