SELECT user_id, count(rating) AS n_ratings, avg(rating) AS mean_rating FROM ratings GROUP BY user_id
