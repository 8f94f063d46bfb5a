-- The uncleaned entity listings that the first pass over companies accepts.
SELECT line_no, export_date, entity_id AS company_id, entity_type,
       if(name IN $markers, NULL, name) AS name, if(image_url IN $markers, NULL, image_url) AS image_url
FROM entities
WHERE entity_id IS NOT NULL AND entity_type IN ('studio', 'producer')
  AND coalesce(length(name), 0) <= 255 AND coalesce(length(image_url), 0) <= 500
