SELECT movie_id, sum(rating) / (count(rating) + 100) AS popularity FROM ratings GROUP BY movie_id
