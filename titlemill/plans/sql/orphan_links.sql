WITH named AS (
    SELECT 'anime_genres' AS table_name, 'anime_id' AS column_name, anime_id AS missing_id FROM anime_genres
    UNION ALL SELECT 'anime_companies', 'anime_id', anime_id FROM anime_companies
    UNION ALL SELECT 'anime_companies', 'company_id', company_id FROM anime_companies
    UNION ALL SELECT 'anime_characters', 'anime_id', anime_id FROM anime_characters
    UNION ALL SELECT 'anime_characters', 'character_id', character_id FROM anime_characters
    UNION ALL SELECT 'anime_voice_actors', 'character_id', character_id FROM anime_voice_actors
    UNION ALL SELECT 'anime_voice_actors', 'person_id', person_id FROM anime_voice_actors
), held AS (
    SELECT 'anime_id' AS column_name, anime_id AS missing_id FROM load_titles
    UNION ALL SELECT 'company_id', company_id FROM load_companies
    UNION ALL SELECT 'character_id', entity_id FROM staged_entities WHERE master = 'character_entity'
    UNION ALL SELECT 'person_id', entity_id FROM staged_entities WHERE master = 'voice_actor'
)
SELECT table_name, column_name, missing_id, count(*) AS link_rows,
       if(column_name = 'anime_id', EXISTS (FROM anime WHERE anime_id = missing_id),
          EXISTS (FROM entities WHERE entity_id = missing_id)) AS was_listed
FROM named ANTI JOIN held USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY table_name, column_name, missing_id
