SELECT * EXCLUDE (line_no, export_date, raw_start_date, accepted) FROM title_rows
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY line_no DESC) = 1
