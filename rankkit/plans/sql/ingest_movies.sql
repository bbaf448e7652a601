SELECT movie_id, title, list_filter(string_split(genres, '|'), lambda g: length(g) > 0) AS genres FROM movies
