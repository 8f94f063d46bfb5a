SELECT anime_id, character_id, stored_role AS role, min(export_date) AS export_date, count(*) - 1 AS ignored_rows,
       count(*) FILTER (listed_role IS DISTINCT FROM stored_role) AS conflicting_rows
FROM (
    SELECT anime_id, character_id, export_date, role AS listed_role,
           first_value(role) OVER (PARTITION BY anime_id, character_id ORDER BY export_date, line_no) AS stored_role
    FROM (SELECT DISTINCT * FROM appearance_rows)
)
GROUP BY anime_id, character_id, stored_role
