WITH act AS (
    SELECT user_id, count(*) AS n_rows FROM ratings GROUP BY user_id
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
)
SELECT r.user_id, r.movie_id, r.rating, r.ts, c.cohort
FROM ratings r JOIN cohorts c USING (user_id)
WHERE c.cohort = 'validation'
