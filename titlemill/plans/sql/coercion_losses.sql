WITH cells AS (
    SELECT line_no, unnest([
        {column_name: 'start_date', raw_value: v.start_date, loss: if(r.start_date IS NULL, 'nulled', NULL)},
        ('end_date', v.end_date, if(r.end_date IS NULL, 'nulled', NULL)),
        ('episodes', v.episodes, CASE
            WHEN v.episodes NOT SIMILAR TO ' *$number *' THEN 'zeroed'
            WHEN trunc(try_cast(v.episodes AS DOUBLE)) IS DISTINCT FROM r.episodes THEN 'zeroed'
            WHEN try_cast(v.episodes AS DOUBLE) <> r.episodes THEN 'truncated'
        END)
    ], recursive := true)
    FROM title_values v JOIN title_rows r USING (line_no)
)
SELECT column_name, raw_value, loss, count(*) AS row_count, min(line_no) AS first_line_no
FROM cells
WHERE raw_value IS NOT NULL AND loss IS NOT NULL
GROUP BY ALL
