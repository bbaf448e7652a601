SELECT 'factor' AS kind, source, count(*) AS n_skipped FROM factor_lines WHERE NOT regexp_matches(line, '^Row\(id=([0-9]+), features=\[([-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?(?:, [-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)*)\]\)$') GROUP BY source
UNION ALL
SELECT 'rec' AS kind, source, count(*) AS n_skipped FROM rec_lines WHERE NOT regexp_matches(line, '^Row\(userId=([0-9]+), movieId=\[((?:-?[0-9]+(?:, -?[0-9]+)*)?)\]\)$') GROUP BY source
