SELECT movie_id, count(rating) AS n_ratings, sum(rating) AS total FROM ratings GROUP BY movie_id
