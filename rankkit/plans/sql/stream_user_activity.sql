SELECT user_id, count(*) AS n_rows FROM ratings GROUP BY user_id
