select attribute, attribute_value, count(*) as row_count,
       count(*) / sum(count(*)) over (partition by attribute) as row_share
from (
    select unnest(['is_online', 'has_promotion', 'paymethod', 'browser', 'tickets_sold'])
               as attribute,
           unnest([is_online::varchar, (promotion_key is not null)::varchar, paymethod, browser,
                   tickets_sold::varchar]) as attribute_value
    from transaction_ft
)
group by attribute, attribute_value
