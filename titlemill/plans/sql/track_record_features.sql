WITH teams AS (
    SELECT 'studio' AS team, anime_id, company_id AS member FROM studio_credits
    UNION SELECT 'producer', anime_id, company_id FROM producer_credits
    UNION SELECT 'cast', anime_id, person_id FROM load_voice_actors
), dated AS (
    SELECT team, member, anime_id, start_date, members FROM teams JOIN load_titles USING (anime_id)
), records AS (
    SELECT own.team, own.member, own.anime_id, avg(ln(1 + earlier.members::DOUBLE)) AS record
    FROM dated own JOIN dated earlier USING (team, member)
    WHERE earlier.start_date < own.start_date AND earlier.members >= 0
    GROUP BY ALL
)
SELECT anime_id,
       count(record) FILTER (team = 'studio') AS known_studios,
       avg(record) FILTER (team = 'studio') AS studio_record,
       count(record) FILTER (team = 'producer') AS known_producers,
       avg(record) FILTER (team = 'producer') AS producer_record,
       count(record) FILTER (team = 'cast') AS known_cast,
       avg(record) FILTER (team = 'cast') AS cast_record
FROM load_titles LEFT JOIN records USING (anime_id)
GROUP BY anime_id
