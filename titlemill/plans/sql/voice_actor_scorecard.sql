WITH parts AS (
    SELECT person_id, count(DISTINCT anime_id) AS titles, count(DISTINCT character_id) AS characters,
           count(DISTINCT lower(strip_accents(language))) FILTER (language <> '') AS languages,
           count(DISTINCT anime_id) FILTER (lower(strip_accents(role)) = 'main') AS main_titles
    FROM load_voice_actors JOIN load_characters USING (anime_id, character_id)
    GROUP BY person_id
), means AS (
    SELECT person_id, avg(score) AS avg_score, avg(log_members) AS avg_log_members
    FROM (SELECT DISTINCT person_id, anime_id FROM load_voice_actors) JOIN measured_titles USING (anime_id)
    GROUP BY person_id
)
SELECT person_id, name, titles, characters, languages, main_titles, avg_score, avg_log_members
FROM parts JOIN means USING (person_id) JOIN load_entities ON entity_id = person_id
