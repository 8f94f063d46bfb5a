SELECT master, entity_id AS master_id, name, image_url, export_date FROM entity_rows
WHERE accepted AND master IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY master, entity_id ORDER BY export_date DESC, line_no DESC) = 1
