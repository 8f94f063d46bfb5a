SELECT table_name, export_date, count(*) AS received_rows, count(DISTINCT line_no) AS records,
       received_rows - records AS resent_rows, count(DISTINCT line_no) FILTER (NOT complete) AS incomplete_records
FROM (
    SELECT 'anime_companies' AS table_name, export_date, line_no,
           line_no IN (SELECT line_no FROM credit_rows) AS complete
    FROM anime_companies
    UNION ALL
    SELECT 'anime_characters', export_date, line_no, line_no IN (SELECT line_no FROM appearance_rows)
    FROM anime_characters
    UNION ALL
    SELECT 'anime_voice_actors', export_date, line_no, line_no IN (SELECT line_no FROM casting_rows)
    FROM anime_voice_actors
)
GROUP BY table_name, export_date
