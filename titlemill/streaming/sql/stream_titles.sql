SELECT * EXCLUDE (line_no, raw_start_date, accepted) FROM title_rows
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY export_date DESC, line_no) = 1
