WITH clean AS (
    SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts IS NOT NULL
),
act AS (
    SELECT user_id, count(*) AS n_rows FROM clean GROUP BY user_id
),
quota AS (
    SELECT count(*) * 2 // 10 AS q FROM act
),
eligible AS (
    SELECT user_id, row_number() OVER (ORDER BY md5('42:' || CAST(user_id AS VARCHAR)), user_id) AS pos
    FROM act WHERE n_rows >= 5
),
cohorts AS (
    SELECT a.user_id, a.n_rows >= 5 AS eligible,
           CASE WHEN e.pos <= (SELECT q FROM quota) THEN 'validation'
                WHEN e.pos <= 2 * (SELECT q FROM quota) THEN 'test'
                ELSE 'train' END AS cohort
    FROM act a LEFT JOIN eligible e USING (user_id)
),
ranked AS (
    SELECT user_id, movie_id, rating, ts, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id ASC, rating DESC NULLS LAST) AS INTEGER) AS recency_rank FROM clean
)
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.recency_rank,
       CASE WHEN c.cohort IN ('validation', 'test') AND r.recency_rank <= 3 THEN c.cohort ELSE 'train' END AS split
FROM ranked r JOIN cohorts c USING (user_id)
