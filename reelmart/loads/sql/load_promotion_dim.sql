select promotion_key, promotion_id, promotion_type, promotion_type || ' promotion' as description,
       if(promotion_type = 'None', 0, discount)::decimal(5, 2) as discount
from promotion_dt
