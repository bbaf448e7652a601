WITH pop AS (
    SELECT movie_id, sum(rating) / (count(rating) + 100) AS popularity FROM ratings GROUP BY movie_id
),
r AS (SELECT min(popularity) AS lo, max(popularity) AS hi FROM pop)
SELECT movie_id, popularity,
       CASE WHEN popularity IS NULL THEN NULL WHEN r.hi = r.lo THEN 0.0
            ELSE (popularity - r.lo) / (r.hi - r.lo) END AS scaled
FROM pop, r
