SELECT row_number() OVER (ORDER BY min(genre_name)) AS genre_id, min(genre_name) AS genre_name, genre_key
FROM genre_labels
GROUP BY genre_key
