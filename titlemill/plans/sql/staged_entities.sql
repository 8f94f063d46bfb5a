-- For each id, the version that was the last to appear for the first time.
SELECT entity_id, entity_type, name, image_url, master
FROM entity_rows
WHERE accepted
GROUP BY entity_id, entity_type, name, image_url, master
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY min(line_no) DESC) = 1
