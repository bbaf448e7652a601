WITH picks AS (
    SELECT movie_id, g[1 + CAST(CAST(('0x' || substr(md5('42:pick_genre:' || CAST(movie_id AS VARCHAR)), 1, 8)) AS UBIGINT) % len(g) AS BIGINT)] AS genre
    FROM (SELECT movie_id, list_filter(string_split(genres, '|'), lambda x: length(x) > 0) AS g FROM movies)
)
SELECT movie_id, genre FROM picks
