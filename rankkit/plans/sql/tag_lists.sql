SELECT movie_id, list_sort(list(tag)) AS tags FROM tags WHERE tag IS NOT NULL GROUP BY movie_id
