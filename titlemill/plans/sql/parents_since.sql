-- Each id in a parent table, with the export that first stores it.
WITH staged AS (
    SELECT export_date, entity_id, master FROM entity_rows WHERE accepted
    GROUP BY export_date, entity_id, master, entity_type, name, image_url
    QUALIFY row_number() OVER (PARTITION BY export_date, entity_id ORDER BY min(line_no) DESC) = 1
)
SELECT table_name, id, min(export_date) AS since
FROM (
    SELECT 'anime_dim' AS table_name, anime_id AS id, export_date FROM titles_by_export
    UNION ALL SELECT 'entities', entity_id, export_date FROM staged
    UNION ALL SELECT master, entity_id, export_date FROM staged WHERE master IS NOT NULL
    UNION ALL SELECT 'company', company_id, export_date FROM listed_companies
)
GROUP BY ALL
