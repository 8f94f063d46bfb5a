WITH voices AS (
    SELECT anime_id, person_id, min(language) OVER (PARTITION BY lower(strip_accents(language))) AS language
    FROM load_voice_actors
    WHERE language <> ''
)
SELECT year, language, count(DISTINCT anime_id) AS titles, count(DISTINCT person_id) AS people,
       titles / max(year_titles) AS title_share
FROM voices JOIN (SELECT *, count(*) OVER (PARTITION BY year) AS year_titles FROM measured_titles) USING (anime_id)
WHERE year IS NOT NULL
GROUP BY year, language
