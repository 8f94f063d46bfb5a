SELECT company_id, entity_type, name, image_url
FROM (
    SELECT company_id, entity_type, name, image_url, 1 AS pass, min(line_no) AS line_no
    FROM listed_companies GROUP BY ALL
    UNION ALL
    SELECT entity_id, entity_type, name, image_url, 2, 0 FROM staged_entities WHERE master = 'company'
)
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY pass DESC, line_no DESC) = 1
