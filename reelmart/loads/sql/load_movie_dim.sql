select movie_key, movie_id, release_date, language, star,
       array_to_string(
           [trim(piece, ' ') for piece in string_split(movie_cast, ',') if trim(piece, ' ') <> ''],
           ', '
       ) as movie_cast,
       country,
       array_to_string([
           case when not regexp_full_match(title[n], '\pL') then title[n]
                when regexp_full_match(title[n - 1], '[\p{Lu}\p{Ll}\p{Lt}]') then lower(title[n])
                else upper(title[n])
           end
           for n in generate_series(1, length(title))
       ], '') as title,
       genre, director
from movie_dt
