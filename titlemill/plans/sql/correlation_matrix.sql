WITH names AS (
    SELECT [
        'score', 'log_members', 'genre_count', 'company_count', 'studio_count', 'producer_count', 'voice_actor_count',
        'japanese_va_count', 'year'
    ] AS listed
), cells AS (
    UNPIVOT (SELECT anime_id, COLUMNS(* EXCLUDE (anime_id, title, type, start_date))::DOUBLE FROM export_features)
    ON COLUMNS(* EXCLUDE (anime_id))
), points AS (
    SELECT a.name AS column_a, b.name AS column_b, a.value AS x, b.value AS y FROM cells a JOIN cells b USING (anime_id)
)
SELECT column_a, column_b, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS r
FROM (SELECT column_a, unnest(listed) AS column_b FROM (SELECT unnest(listed) AS column_a, listed FROM names))
LEFT JOIN points USING (column_a, column_b)
GROUP BY ALL
