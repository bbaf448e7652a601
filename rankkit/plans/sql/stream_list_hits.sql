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
clean AS (
    SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
    WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) AND ts IS NOT NULL
)
SELECT make_timestamp((ts // 604800) * 604800 * 1000000) AS window_start, count(*) AS n_ratings,
       count(*) FILTER (list_contains(predicted, movie_id)) AS n_hits,
       count(*) FILTER (list_contains(predicted, movie_id)) / count(*) AS hit_share
FROM clean JOIN rec_lists USING (user_id) GROUP BY ts // 604800
