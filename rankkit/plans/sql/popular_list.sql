WITH pop AS (
    SELECT movie_id, sum(rating) / (count(rating) + 100) AS popularity FROM ratings GROUP BY movie_id
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, movie_id) AS INTEGER) AS pos, movie_id, popularity
    FROM pop QUALIFY pos <= 100
)
SELECT list(movie_id ORDER BY pos) AS predicted FROM top
