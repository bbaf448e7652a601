SELECT user_id, count(*) AS n_rows, count(*) >= 5 AS eligible FROM ratings GROUP BY user_id
