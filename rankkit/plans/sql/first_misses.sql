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
misses AS (
    SELECT user_id, unnest(truth) AS movie_id FROM pairs
    WHERE NOT list_has_any(predicted, truth)
)
SELECT CAST(row_number() OVER (ORDER BY user_id, movie_id) AS INTEGER) AS pos, user_id, movie_id
FROM misses ORDER BY user_id, movie_id LIMIT 50
