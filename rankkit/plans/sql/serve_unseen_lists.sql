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
),
users AS (SELECT user_id FROM ratings UNION SELECT user_id FROM rec_lists),
personal AS (SELECT user_id, generate_subscripts(predicted, 1) AS place, unnest(predicted) AS movie_id FROM rec_lists),
popular AS (
    SELECT movie_id, row_number() OVER (ORDER BY sum(rating) / (count(*) + 100) DESC, movie_id) AS place
    FROM clean GROUP BY movie_id
),
entries AS (
    SELECT user_id, movie_id, 'personal' AS origin, place FROM personal
    UNION ALL SELECT user_id, movie_id, 'popular', place FROM users, popular
),
once AS (
    SELECT * FROM entries e SEMI JOIN movies m ON m.movie_id = e.movie_id
    ANTI JOIN ratings r ON r.user_id = e.user_id AND r.movie_id = e.movie_id
    QUALIFY row_number() OVER (PARTITION BY e.user_id, e.movie_id ORDER BY origin, place) = 1
),
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY origin, place) AS INTEGER) AS pos FROM once)
SELECT user_id, pos, movie_id, title, origin FROM numbered JOIN movies USING (movie_id) WHERE pos <= 100
