SELECT user_id, movie_id, rating, ts,
       CASE WHEN rating IS NULL THEN 'null_rating'
            WHEN rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
            ELSE 'null_ts' END AS reason
FROM (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings)
WHERE rating IS NULL OR rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) OR ts IS NULL
