SELECT DISTINCT line_no, (SELECT min(anime_id)
FROM load_characters c WHERE c.character_id = v.character_id) AS anime_id,
       character_id, person_id, language
FROM anime_voice_actors v
WHERE character_id IS NOT NULL AND person_id IS NOT NULL
