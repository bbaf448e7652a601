WITH rec_cand AS (
    SELECT source, line_no,
           TRY_CAST(regexp_extract(line, '^Row\(userId=([0-9]+), movieId=\[((?:-?[0-9]+(?:, -?[0-9]+)*)?)\]\)$', 1) AS BIGINT) AS user_id,
           CASE WHEN regexp_extract(line, '^Row\(userId=([0-9]+), movieId=\[((?:-?[0-9]+(?:, -?[0-9]+)*)?)\]\)$', 2) = '' THEN CAST([] AS BIGINT[])
                ELSE list_transform(string_split(regexp_extract(line, '^Row\(userId=([0-9]+), movieId=\[((?:-?[0-9]+(?:, -?[0-9]+)*)?)\]\)$', 2), ', '), lambda v: TRY_CAST(v AS BIGINT)) END AS predicted
    FROM rec_lines
    WHERE regexp_matches(line, '^Row\(userId=([0-9]+), movieId=\[((?:-?[0-9]+(?:, -?[0-9]+)*)?)\]\)$')
),
rec_lists AS (
    SELECT user_id, predicted FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY source DESC, line_no DESC) AS rn
        FROM rec_cand
        WHERE user_id IS NOT NULL AND NOT list_bool_or(list_transform(predicted, lambda v: v IS NULL))
    ) WHERE rn = 1
),
newest AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id ASC, rating DESC NULLS LAST) AS rk FROM ratings
),
truth_sets AS (
    SELECT user_id, list_sort(list_distinct(list(movie_id))) AS truth FROM newest WHERE rk <= 3 GROUP BY user_id
),
pairs AS (
    SELECT l.user_id, l.predicted, t.truth FROM rec_lists l JOIN truth_sets t USING (user_id)
),
scores AS (
    SELECT user_id,
           CASE WHEN len(truth) = 0 OR len(predicted) = 0 THEN 0.0 ELSE list_sum(list_transform(predicted, lambda x, i: CASE WHEN list_contains(truth, x) THEN len(list_filter(predicted[1:i], lambda y: list_contains(truth, y))) / i ELSE 0.0 END)) / len(truth) END AS ap,
           CASE WHEN len(truth) = 0 OR len(predicted) = 0 THEN 0.0 ELSE len(list_filter(predicted[1:100], lambda x: list_contains(truth, x))) / 100.0 END AS precision_at_k,
           CASE WHEN len(truth) = 0 OR len(predicted) = 0 THEN 0.0 ELSE coalesce(list_sum(list_transform(predicted[1:100], lambda x, i: CASE WHEN list_contains(truth, x) THEN 1.0 / log2(i + 1) ELSE 0.0 END)), 0.0) / list_sum(list_transform(range(1, least(100, len(truth)) + 1), lambda i: 1.0 / log2(i + 1))) END AS ndcg_at_k
    FROM pairs
)
SELECT count(*) AS n_users, avg(ap) AS map FROM scores
