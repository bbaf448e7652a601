SELECT DISTINCT user_id, movie_id, tag, ts FROM tags
WHERE tag IS NOT NULL AND regexp_matches(tag, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  AND movie_id IN (SELECT movie_id FROM movies)
