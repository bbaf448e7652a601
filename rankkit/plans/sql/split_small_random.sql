WITH clean AS (
    SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts IS NOT NULL
),
users AS (
    SELECT DISTINCT user_id FROM clean
),
sizes AS (
    SELECT count(*) * 6 // 10 AS n_train, count(*) * 2 // 10 AS n_val FROM users
),
placed AS (
    SELECT user_id, row_number() OVER (ORDER BY md5('42:' || CAST(user_id AS VARCHAR)), user_id) AS pos FROM users
),
cohorts AS (
    SELECT user_id,
           CASE WHEN pos <= (SELECT n_train FROM sizes) THEN 'train'
                WHEN pos <= (SELECT n_train + n_val FROM sizes) THEN 'validation'
                ELSE 'test' END AS cohort
    FROM placed
),
ranked AS (
    SELECT user_id, movie_id, rating, ts, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id ASC, rating DESC NULLS LAST) AS INTEGER) AS recency_rank FROM clean
)
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.recency_rank,
       CASE WHEN c.cohort IN ('validation', 'test') AND r.recency_rank <= 3 THEN c.cohort ELSE 'train' END AS split
FROM ranked r JOIN cohorts c USING (user_id)
