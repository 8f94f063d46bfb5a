-- The listing that each export upserts for a title.
SELECT * EXCLUDE (line_no, raw_start_date, accepted) FROM title_rows
QUALIFY row_number() OVER (PARTITION BY export_date, anime_id ORDER BY line_no) = 1 AND accepted
