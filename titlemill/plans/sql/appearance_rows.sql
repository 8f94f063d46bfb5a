-- Complete character appearances.
SELECT line_no, export_date, anime_id, character_id, if(role IN $markers, NULL, left(role, 50)) AS role
FROM anime_characters
WHERE anime_id IS NOT NULL AND character_id IS NOT NULL
