SELECT user_id, CASE WHEN n_ratings > 0 THEN log10(n_ratings) END AS log_n FROM (SELECT user_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY user_id)
