WITH RECURSIVE leads AS (
    SELECT anime_id, character_id FROM load_characters WHERE lower(strip_accents(role)) = 'main'
), reached(anime_id, origin) AS (
    SELECT anime_id, anime_id FROM load_titles
    UNION
    SELECT b.anime_id, origin
    FROM reached JOIN leads a USING (anime_id) JOIN leads b USING (character_id)
    WHERE origin < b.anime_id
)
SELECT anime_id, franchise_id, count(*) OVER franchise AS franchise_titles,
       min(start_date) OVER franchise AS first_start_date
FROM (SELECT anime_id, min(origin) AS franchise_id FROM reached GROUP BY anime_id) JOIN load_titles USING (anime_id)
WINDOW franchise AS (PARTITION BY franchise_id)
