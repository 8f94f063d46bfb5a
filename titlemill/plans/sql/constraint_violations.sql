WITH texts AS (
    SELECT 'anime' AS table_name, line_no, unnest([
        {column_name: 'anime_id', cell: anime_id::VARCHAR, required: true, longest: NULL::INTEGER},
        ('title', title, true, 255), ('type', type, false, 50), ('image_url', image_url, false, 500)
    ], recursive := true)
    FROM title_values
    UNION ALL
    SELECT 'entities', line_no, unnest([
        {column_name: 'entity_id', cell: entity_id::VARCHAR, required: true, longest: NULL::INTEGER},
        ('entity_type', entity_type, true, 50), ('name', name, true, 255), ('image_url', image_url, false, 500)
    ], recursive := true)
    FROM entity_rows
)
SELECT table_name, line_no, column_name, if(cell IS NULL, 'required', 'too_long') AS reason,
       length(cell)::INTEGER AS found_length
FROM texts
WHERE required AND cell IS NULL OR length(cell) > longest
UNION ALL
SELECT 'anime', line_no, 'score', 'out_of_range', NULL FROM title_values WHERE abs(score) >= 99.995
