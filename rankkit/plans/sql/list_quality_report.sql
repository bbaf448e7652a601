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
entries AS (SELECT user_id, generate_subscripts(predicted, 1) AS pos, unnest(predicted) AS movie_id FROM rec_lists),
catalogue AS (SELECT movie_id, list_distinct(list_filter(string_split(genres, '|'), lambda g: g <> '')) AS genres FROM movies),
placed AS (
    SELECT user_id, movie_id, genres, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS place
    FROM (SELECT user_id, movie_id, min(pos) AS pos FROM entries GROUP BY ALL) JOIN catalogue USING (movie_id)
),
cuts AS (SELECT k, p.* FROM placed p JOIN (SELECT unnest([50, 100, 200]) AS k) ON place <= k),
raters AS (SELECT movie_id, log2((SELECT count(DISTINCT user_id) FROM ratings) / count(DISTINCT user_id)) AS surprise FROM ratings GROUP BY movie_id),
counted AS (
    SELECT k, m.movie_id, count(c.user_id) AS lists, row_number() OVER (PARTITION BY k ORDER BY count(c.user_id)) AS i
    FROM movies m CROSS JOIN (SELECT DISTINCT k FROM cuts) LEFT JOIN cuts c USING (k, movie_id) GROUP BY k, m.movie_id
),
uneven AS (
    SELECT k, count(*) FILTER (lists > 0) / count(*) AS coverage,
           sum((2 * i - (SELECT count(*) FROM movies) - 1) * lists) / (count(*) * sum(lists)) AS gini
    FROM counted GROUP BY k
),
surprising AS (SELECT k, count(DISTINCT user_id) AS n_lists, avg(surprise) AS novelty FROM cuts LEFT JOIN raters USING (movie_id) GROUP BY k),
pairs AS (
    SELECT a.k, a.user_id,
           avg(CASE WHEN len(a.genres) + len(b.genres) = 0 THEN 0
                    ELSE 1 - len(list_intersect(a.genres, b.genres)) / len(list_distinct(list_concat(a.genres, b.genres))) END) AS distance
    FROM cuts a JOIN cuts b ON a.k = b.k AND a.user_id = b.user_id AND a.place < b.place GROUP BY a.k, a.user_id
),
spread AS (SELECT k, avg(distance) AS diversity FROM pairs GROUP BY k)
SELECT k, n_lists, coverage, gini, novelty, diversity
FROM surprising JOIN uneven USING (k) LEFT JOIN spread USING (k)
