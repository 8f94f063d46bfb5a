SELECT entity_id, count(*) AS listings, count(DISTINCT (r.entity_type, r.name, r.image_url)) AS versions,
       count(DISTINCT r.name) AS name_count, count(DISTINCT lower(strip_accents(r.entity_type))) AS type_count,
       w.entity_type AS winning_type, w.name AS winning_name
FROM entity_rows r JOIN load_entities w USING (entity_id)
WHERE accepted
GROUP BY ALL
HAVING versions > 1
