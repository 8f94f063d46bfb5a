SELECT master, entity_id AS master_id, if(master = 'company', entity_type, NULL) AS entity_type, name, image_url
FROM staged_entities
WHERE master IS NOT NULL
