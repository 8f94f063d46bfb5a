SELECT DISTINCT anime_id, genre_id, d.genre_name
FROM genre_labels JOIN genre_dictionary d USING (genre_key) JOIN load_titles USING (anime_id)
