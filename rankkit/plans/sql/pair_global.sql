WITH pop AS (
    SELECT movie_id, sum(rating) / (count(rating) + 100) AS popularity FROM ratings GROUP BY movie_id
),
top AS (
    SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, movie_id) AS INTEGER) AS pos, movie_id, popularity
    FROM pop QUALIFY pos <= 100
),
ranked AS (
    SELECT user_id, movie_id, rating, ts, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id ASC, rating DESC NULLS LAST) AS INTEGER) AS recency_rank FROM ratings
)
SELECT t.user_id, t.truth, (SELECT list(movie_id ORDER BY pos) FROM top) AS predicted
FROM (SELECT user_id, list_sort(list(movie_id)) AS truth FROM ranked WHERE recency_rank <= 3 GROUP BY user_id) t
