-- Each stored link, with the first export that lists it while its parents are stored.
WITH appearances AS (
    SELECT anime_id, character_id, min(export_date) AS since
    FROM appearance_rows
    JOIN parents_since t ON t.table_name = 'anime_dim' AND t.id = anime_id AND t.since <= export_date
    JOIN parents_since c ON c.table_name = 'character_entity' AND c.id = character_id AND c.since <= export_date
    GROUP BY ALL
)
SELECT 'anime_character' AS table_name, * FROM appearances
UNION ALL BY NAME
SELECT 'anime_genre_map' AS table_name, anime_id, genre_key, min(export_date) AS since
FROM genre_labels JOIN parents_since t ON t.table_name = 'anime_dim' AND t.id = anime_id AND t.since <= export_date
GROUP BY ALL
UNION ALL BY NAME
SELECT 'anime_company' AS table_name, anime_id, company_id, role_key, min(export_date) AS since
FROM credit_rows
JOIN parents_since t ON t.table_name = 'anime_dim' AND t.id = anime_id AND t.since <= export_date
JOIN parents_since c ON c.table_name = 'company' AND c.id = company_id AND c.since <= export_date
GROUP BY ALL
UNION ALL BY NAME
SELECT 'anime_voice_actor' AS table_name, anime_id, character_id, person_id, language_key, min(export_date) AS since
FROM casting_rows
JOIN appearances a USING (character_id)
JOIN parents_since p ON p.table_name = 'voice_actor' AND p.id = person_id AND p.since <= export_date
WHERE a.since <= export_date
GROUP BY ALL
