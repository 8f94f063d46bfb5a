-- Complete voice castings.
SELECT *, lower(strip_accents(language)) AS language_key
FROM (SELECT * REPLACE (if(language NOT IN $markers, left(language, 50), '') AS language) FROM anime_voice_actors)
WHERE character_id IS NOT NULL AND person_id IS NOT NULL
