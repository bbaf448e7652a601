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
),
split AS (
SELECT r.user_id, r.movie_id, r.rating, r.ts, r.recency_rank,
       CASE WHEN c.cohort IN ('validation', 'test') AND r.recency_rank <= 3 THEN c.cohort ELSE 'train' END AS split
FROM ranked r JOIN cohorts c USING (user_id)
),
priors AS (
    SELECT unnest([1, 5, 10, 20, 50, 100]) AS prior
),
stats AS (
    SELECT movie_id, count(rating) AS n, sum(rating) AS total FROM split WHERE split = 'train' GROUP BY movie_id
),
scored AS (
    SELECT p.prior, s.movie_id, s.total / (s.n + p.prior) AS popularity FROM stats s, priors p
),
lists AS (
    SELECT prior, list(movie_id ORDER BY pos) AS predicted FROM (
        SELECT prior, movie_id, row_number() OVER (PARTITION BY prior ORDER BY popularity DESC NULLS LAST, movie_id) AS pos FROM scored
    ) WHERE pos <= 100 GROUP BY prior
),
val_truth AS (
    SELECT user_id, list_distinct(list(movie_id)) AS truth FROM split WHERE split = 'validation' GROUP BY user_id
),
sweep AS (
    SELECT CAST(l.prior AS INTEGER) AS prior, count(*) AS n_users,
           avg(CASE WHEN len(t.truth) = 0 OR len(l.predicted) = 0 THEN 0.0 ELSE list_sum(list_transform(l.predicted, lambda x, i: CASE WHEN list_contains(t.truth, x) THEN len(list_filter(l.predicted[1:i], lambda y: list_contains(t.truth, y))) / i ELSE 0.0 END)) / len(t.truth) END) AS map,
           avg(CASE WHEN len(t.truth) = 0 OR len(l.predicted) = 0 THEN 0.0 ELSE len(list_filter(l.predicted[1:100], lambda x: list_contains(t.truth, x))) / 100.0 END) AS precision_at_k,
           avg(CASE WHEN len(t.truth) = 0 OR len(l.predicted) = 0 THEN 0.0 ELSE coalesce(list_sum(list_transform(l.predicted[1:100], lambda x, i: CASE WHEN list_contains(t.truth, x) THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0) / list_sum(list_transform(range(1, least(100, len(t.truth)) + 1), lambda i: 1.0 / log2(i + 1))) END) AS ndcg_at_k
    FROM lists l, val_truth t GROUP BY l.prior
),
best AS (
    SELECT prior, map FROM sweep ORDER BY round(map, 12) DESC, prior DESC LIMIT 1
)
SELECT prior, map FROM best
