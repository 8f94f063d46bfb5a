SELECT character_id, name, count(DISTINCT anime_id) AS titles, count(DISTINCT person_id) AS people,
       count(DISTINCT (person_id, language)) AS castings, count(*) AS credit_rows,
       count(*) / (SELECT count(*) FROM load_voice_actors) AS row_share
FROM load_voice_actors JOIN load_entities ON entity_id = character_id
GROUP BY character_id, name
HAVING titles >= 2
