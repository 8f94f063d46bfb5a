-- The first listing of each title, if it is accepted.
SELECT * FROM title_rows
QUALIFY row_number() OVER (PARTITION BY anime_id ORDER BY line_no) = 1 AND accepted
