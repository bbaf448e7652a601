WITH users AS (
    SELECT DISTINCT user_id FROM ratings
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
)
SELECT user_id, cohort FROM cohorts
