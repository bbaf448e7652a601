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
)
, placed AS (
    SELECT v.id AS user_id, v.features[1] AS x, v.features[2] AS y, p.mean_rating,
           CASE WHEN p.n_ratings > 0 THEN log10(p.n_ratings) END AS log_n
    FROM (SELECT * FROM vectors WHERE side = 'user') v
    LEFT JOIN (SELECT user_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY user_id) p ON p.user_id = v.id
),
r AS (SELECT min(mean_rating) AS m_lo, max(mean_rating) AS m_hi, min(log_n) AS l_lo, max(log_n) AS l_hi FROM placed)
SELECT user_id, x, y, mean_rating, log_n,
       CASE WHEN mean_rating IS NULL THEN NULL WHEN r.m_hi = r.m_lo THEN 0.0 ELSE (mean_rating - r.m_lo) / (r.m_hi - r.m_lo) END AS scaled_mean,
       CASE WHEN log_n IS NULL THEN NULL WHEN r.l_hi = r.l_lo THEN 0.0 ELSE (log_n - r.l_lo) / (r.l_hi - r.l_lo) END AS scaled_log_n
FROM placed, r
