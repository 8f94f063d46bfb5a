SELECT row_number() OVER (ORDER BY first_export, genre_name) AS genre_id, *
FROM (
    SELECT first(genre_name ORDER BY export_date, genre_name) AS genre_name, min(export_date) AS first_export,
           count(*) AS label_rows
    FROM genre_labels
    GROUP BY genre_key
)
