WITH compared AS (
    SELECT *, lag(cells) OVER (PARTITION BY anime_id ORDER BY export_date) AS earlier
    FROM (SELECT *, [UNPACK(COLUMNS(* EXCLUDE (export_date))::VARCHAR)] AS cells FROM titles_by_export)
), counted AS (
    SELECT *, len(list_filter(cells, lambda cell, i: cell IS DISTINCT FROM earlier[i])) AS differing FROM compared
)
SELECT export_date, anime_id,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN differing > 0 THEN 'updated' ELSE 'unchanged' END AS outcome,
       if(earlier IS NULL, 0, differing)::INTEGER AS changed_columns, score, members
FROM counted
