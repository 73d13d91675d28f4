with labels (table_name, column_name, spelling) as (
    select 'customer_dt', 'gender', gender from customer_dt
    union all
    select 'movie_dt', unnest(['title', 'genre', 'director']), unnest([title, genre, director])
    from movie_dt
    union all
    select 'cinema_dt', unnest(['cinema_name', 'city', 'state']), unnest([cinema_name, city, state])
    from cinema_dt
    union all
    select 'promotion_dt', 'promotion_type', promotion_type from promotion_dt
    union all
    select 'transaction_ft', unnest(['paymethod', 'browser']), unnest([paymethod, browser])
    from transaction_ft
)
select table_name, column_name, spelling, count(*) as row_count,
       first_value(spelling) over (
           partition by table_name, column_name,
                        lower(trim(regexp_replace(spelling, '[ \t\r\n]+', ' ', 'g'), ' '))
           order by count(*) desc, spelling
       ) as usual_spelling
from labels
where spelling is not null
group by table_name, column_name, spelling
qualify spelling <> usual_spelling
