WITH clean AS (
    SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts IS NOT NULL
),
dated AS (SELECT *, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month FROM clean),
months AS (SELECT DISTINCT month FROM dated),
places AS (
    SELECT m.month, d.movie_id,
           row_number() OVER (PARTITION BY m.month ORDER BY sum(d.rating) / (count(*) + 100) DESC, d.movie_id) AS pos
    FROM months m JOIN dated d ON d.month < m.month GROUP BY m.month, d.movie_id
),
seen AS (SELECT DISTINCT month, user_id, movie_id FROM dated WHERE month > (SELECT min(month) FROM months)),
marked AS (
    SELECT s.*, p.pos, row_number() OVER (PARTITION BY s.month, s.user_id ORDER BY p.pos NULLS LAST) AS nth
    FROM seen s LEFT JOIN places p ON p.month = s.month AND p.movie_id = s.movie_id AND p.pos <= 100
),
users AS (
    SELECT month, user_id, coalesce(sum(nth / pos), 0) / count(*) AS ap, count(pos) / 100.0 AS prec,
           coalesce(sum(1 / log2(pos + 1)), 0) / sum(CASE WHEN nth <= 100 THEN 1 / log2(nth + 1) END) AS ndcg
    FROM marked GROUP BY month, user_id
)
SELECT month, count(*) AS n_users, avg(ap) AS map, avg(prec) AS precision_at_k, avg(ndcg) AS ndcg_at_k
FROM users GROUP BY month
