WITH cand AS (
    SELECT source, line_no,
           CASE WHEN starts_with(source, 'item_factors/') THEN 'item'
                WHEN starts_with(source, 'user_factors/') THEN 'user' END AS side,
           TRY_CAST(regexp_extract(line, '^Row\(id=([0-9]+), features=\[([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?(?:, [-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)*)\]\)$', 1) AS BIGINT) AS id,
           list_transform(string_split(regexp_extract(line, '^Row\(id=([0-9]+), features=\[([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?(?:, [-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)*)\]\)$', 2), ', '), lambda v: TRY_CAST(v AS DOUBLE)) AS features
    FROM factor_lines
    WHERE regexp_matches(line, '^Row\(id=([0-9]+), features=\[([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?(?:, [-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)*)\]\)$')
),
good AS (
    SELECT *, len(features) AS dim FROM cand
    WHERE side IS NOT NULL AND id IS NOT NULL AND NOT list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v)))
),
modal AS (
    SELECT side, arg_max(dim, n * 100000 + dim) AS dim FROM (SELECT side, dim, count(*) AS n FROM good GROUP BY side, dim) GROUP BY side
),
vectors AS (
    SELECT side, id, features FROM (
        SELECT g.*, row_number() OVER (PARTITION BY g.side, g.id ORDER BY g.source DESC, g.line_no DESC) AS rn
        FROM good g JOIN modal m ON g.side = m.side AND g.dim = m.dim
    ) WHERE rn = 1
),
picks AS (
    SELECT movie_id, g[1 + CAST(CAST(('0x' || substr(md5('42:pick_genre:' || CAST(movie_id AS VARCHAR)), 1, 8)) AS UBIGINT) % len(g) AS BIGINT)] AS genre
    FROM (SELECT movie_id, list_filter(string_split(genres, '|'), lambda x: length(x) > 0) AS g FROM movies)
)
, chosen AS (
    SELECT DISTINCT genre FROM picks WHERE movie_id IN (SELECT id FROM vectors WHERE side = 'item') AND genre IS NOT NULL
)
SELECT genre, (SELECT count(*) FROM chosen) AS n_genres FROM chosen
