-- Cleaned entity listings, and whether each meets the table's constraints.
SELECT *, entity_id IS NOT NULL AND coalesce(length(entity_type) <= 50 AND length(name) <= 255, false)
          AND coalesce(length(image_url), 0) <= 500 AS accepted,
       CASE lower(strip_accents(entity_type))
           WHEN 'character' THEN 'character_entity' WHEN 'voice_actor' THEN 'voice_actor'
           WHEN 'studio' THEN 'company' WHEN 'producer' THEN 'company'
       END AS master
FROM (
    SELECT line_no, export_date, entity_id,
           if(entity_type IN $markers OR bare_type IN ('', 'nan', 'None', 'NaN'), NULL, bare_type) AS entity_type,
           if(name IN $markers OR bare_name IN ('', 'nan', 'None', 'NaN'), NULL, bare_name) AS name,
           if(image_url IN $markers, NULL, image_url) AS image_url
    FROM (
        SELECT *, regexp_replace(entity_type, '^[$space]+|[$space]+\z', '', 'g') AS bare_type,
               regexp_replace(name, '^[$space]+|[$space]+\z', '', 'g') AS bare_name
        FROM entities
    )
)
