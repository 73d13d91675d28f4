-- One row per movie and actor in its cast.
select distinct movie_key, genre, trim(piece, ' ') as actor
from (select movie_key, genre, unnest(string_split(movie_cast, ',')) as piece from movie_dt)
where trim(piece, ' ') <> ''
