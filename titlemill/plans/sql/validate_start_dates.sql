WITH fixes AS (
    SELECT fix_no, anime_id, start_date AS raw_date,
           coalesce(start_date IN $markers, true) AS is_blank,
           start_date SIMILAR TO '$date' AND start_date >= '0001'
               AND try_cast(start_date AS DATE) IS NOT NULL AS is_date
    FROM date_fixes
)
SELECT 'date_fixes' AS source, fix_no AS record_no, fixes.anime_id, raw_date,
       CASE
           WHEN is_blank THEN 'blank'
           WHEN NOT is_date THEN 'unreadable'
           WHEN f.anime_id IS NULL THEN 'unknown_title'
           WHEN fix_no < max(fix_no) FILTER (is_date) OVER (PARTITION BY fixes.anime_id) THEN 'superseded'
           ELSE 'applied'
       END AS status,
       f.start_date AS final_date
FROM fixes LEFT JOIN export_features f ON f.anime_id = fixes.anime_id
UNION ALL
SELECT 'anime', line_no, anime_id, raw_start_date, if(fixed_date IS NULL, 'unreadable', 'corrected'), fixed_date
FROM first_listings LEFT JOIN latest_fixes USING (anime_id)
WHERE start_date IS NULL AND raw_start_date NOT IN $markers
