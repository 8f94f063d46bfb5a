WITH stored AS (
    SELECT table_name, since FROM parents_since
    UNION ALL SELECT table_name, since FROM links_since
    UNION ALL SELECT 'genre_dim', min(export_date) FROM genre_labels GROUP BY genre_key
), runs AS (
    SELECT export_date, unnest([
        'anime_dim', 'genre_dim', 'anime_genre_map', 'entities', 'company', 'character_entity', 'voice_actor',
        'anime_company', 'anime_character', 'anime_voice_actor'
    ]) AS table_name
    FROM export_dates
)
SELECT export_date, table_name, count(*) FILTER (since <= export_date) AS stored_rows,
       count(*) FILTER (since = export_date) AS added_rows
FROM runs LEFT JOIN stored USING (table_name)
GROUP BY ALL
