SELECT user_id, movie_id, rating, ts, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, movie_id ASC, rating DESC NULLS LAST) AS INTEGER) AS recency_rank FROM ratings
