SELECT user_id, COUNT(*) AS n FROM ratings GROUP BY user_id ORDER BY user_id;
SELECT id FROM movies WHERE id IS NULL;
SELECT missing FROM movies;
SELECT g.name, COUNT(*) AS n FROM genres g JOIN movie_genres l ON l.genre_id = g.id GROUP BY g.name ORDER BY g.name;
