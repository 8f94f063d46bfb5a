SELECT anime_id, character_id, role
FROM appearance_rows SEMI JOIN load_titles USING (anime_id)
WHERE character_id IN (SELECT entity_id FROM staged_entities WHERE master = 'character_entity')
QUALIFY row_number() OVER (PARTITION BY anime_id, character_id ORDER BY line_no) = 1
