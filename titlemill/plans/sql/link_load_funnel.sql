SELECT table_name, raw_rows, raw_rows - complete AS incomplete_rows, complete - keyed AS repeated_rows,
       keyed - kept AS orphan_rows, kept AS kept_rows
FROM (
    SELECT 'anime_genres' AS table_name, (SELECT count(*) FROM anime_genres) AS raw_rows, count(*) AS complete,
           count(DISTINCT (anime_id, genre_key)) AS keyed, (SELECT count(*) FROM load_genres) AS kept
    FROM genre_labels WHERE anime_id IS NOT NULL
    UNION ALL
    SELECT 'anime_companies', (SELECT count(*) FROM anime_companies), count(*),
           count(DISTINCT (anime_id, company_id, role_key)), (SELECT count(*) FROM load_credits)
    FROM credit_rows
    UNION ALL
    SELECT 'anime_characters', (SELECT count(*) FROM anime_characters), count(*),
           count(DISTINCT (anime_id, character_id)), (SELECT count(*) FROM load_characters)
    FROM appearance_rows
    UNION ALL
    SELECT 'anime_voice_actors', (SELECT count(*) FROM anime_voice_actors), count(*),
           count(DISTINCT (character_id, person_id, language_key)),
           (SELECT count(DISTINCT (character_id, person_id, language)) FROM load_voice_actors)
    FROM casting_rows
)
