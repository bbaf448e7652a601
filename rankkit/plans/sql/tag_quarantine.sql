SELECT user_id, movie_id, tag, ts,
       CASE WHEN tag IS NULL OR NOT regexp_matches(tag, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') THEN 'empty_tag' ELSE 'unknown_movie' END AS reason
FROM (SELECT DISTINCT user_id, movie_id, tag, ts FROM tags)
WHERE tag IS NULL OR NOT regexp_matches(tag, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]') OR movie_id NOT IN (SELECT movie_id FROM movies)
