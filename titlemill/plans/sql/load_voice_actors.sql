SELECT anime_id, character_id, person_id, language
FROM casting_rows JOIN load_characters USING (character_id)
WHERE person_id IN (SELECT entity_id FROM staged_entities WHERE master = 'voice_actor')
QUALIFY row_number() OVER (PARTITION BY anime_id, character_id, person_id, language_key ORDER BY line_no) = 1
