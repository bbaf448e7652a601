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
listed AS (
    SELECT user_id, predicted[1:100] AS personal FROM rec_lists WHERE len(predicted) > 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id ASC, rating DESC NULLS LAST) AS rk,
           user_id IN (SELECT user_id FROM listed) AS is_listed
    FROM ratings
),
truth_sets AS (
    SELECT user_id, list(DISTINCT movie_id) FILTER (rk <= 3) AS truth, count(*) AS n_rows FROM ranked WHERE is_listed GROUP BY user_id
),
top AS (
    SELECT movie_id, sum(rating) / (count(*) + 100) AS popularity
    FROM ranked WHERE rating IS NOT NULL AND NOT (is_listed AND rk <= 3)
    GROUP BY movie_id ORDER BY popularity DESC, movie_id LIMIT 100
),
popular AS (SELECT list(movie_id ORDER BY popularity DESC, movie_id) AS everyone FROM top),
places AS (
    SELECT user_id, 'personal' AS kind, unnest(personal) AS movie_id, generate_subscripts(personal, 1) AS pos FROM listed
    UNION ALL
    SELECT user_id, 'popular', unnest(everyone), generate_subscripts(everyone, 1) FROM truth_sets, popular
),
hits AS (
    SELECT p.user_id, kind, pos, row_number() OVER (PARTITION BY p.user_id, kind ORDER BY pos) AS n, len(truth) AS size
    FROM places p JOIN truth_sets t ON p.user_id = t.user_id AND list_contains(truth, movie_id)
),
ap AS (SELECT user_id, kind, sum(n / pos) / any_value(size) AS ap FROM hits GROUP BY ALL),
scores AS (
    SELECT t.user_id, n_rows, coalesce(a.ap, 0) AS personal, coalesce(b.ap, 0) AS popular
    FROM truth_sets t
    LEFT JOIN ap a ON a.user_id = t.user_id AND a.kind = 'personal'
    LEFT JOIN ap b ON b.user_id = t.user_id AND b.kind = 'popular'
),
banded AS (
    SELECT *, unnest([0, CAST(10 ** (len(CAST(n_rows AS VARCHAR)) - 1) AS BIGINT)]) AS min_rows, personal - popular AS diff FROM scores
)
SELECT min_rows, count(*) AS n_users, avg(personal) AS map_personal, avg(popular) AS map_popular, avg(diff) AS mean_diff,
       stddev_samp(diff) / sqrt(count(*)) AS std_error,
       count(*) FILTER (diff > 1e-12) AS n_better, count(*) FILTER (diff < -1e-12) AS n_worse
FROM banded GROUP BY min_rows
