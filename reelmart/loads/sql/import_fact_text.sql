with unescaped as (
    select line_id, [
        array_to_string([
            case token when '\\' then '\' when '\t' then chr(9) when '\n' then chr(10)
                       when '\r' then chr(13) else token end
            for token in regexp_extract_all(nullif(field, '\N'), '\\[\\tnr]?|[^\\]+')
        ], '')
        for field in fields
    ] as cell
    from {loads/checked_lines}
    where reason is null
)
select line_id, cell[7]::bigint as transaction_id, cell[1]::bigint as date_key,
       cell[2]::bigint as customer_key, cell[3]::bigint as movie_key, cell[4]::bigint as cinema_key,
       cell[5]::bigint as promotion_key, cell[6]::bigint as showing_key, cell[8] as paymethod,
       cell[9] = 't' as is_online, cell[10] as browser, cell[11]::int as tickets_sold,
       cell[12]::decimal(12, 2) as total_price
from unescaped
