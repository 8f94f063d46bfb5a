SELECT genre_name, row_number() OVER (PARTITION BY genre_name ORDER BY members DESC, anime_id)::INTEGER AS place,
       anime_id, title, members, score
FROM load_genres JOIN load_titles USING (anime_id)
WHERE members IS NOT NULL
QUALIFY place <= 10
