SELECT * FROM (VALUES
    ('anime_dim', (SELECT count(*) FROM anime), (SELECT count(*) FROM load_titles)),
    ('genre_dim', (SELECT count(*) FROM anime_genres), (SELECT count(*) FROM genre_dictionary)),
    ('anime_genre_map', (SELECT count(*) FROM anime_genres), (SELECT count(*) FROM load_genres)),
    ('entities', (SELECT count(*) FROM entities), (SELECT count(*) FROM load_entities)),
    ('company', (SELECT count(*) FROM entities), (SELECT count(*) FROM load_companies)),
    ('character_entity', (SELECT count(*) FROM entities),
        (SELECT count(*) FROM staged_entities WHERE master = 'character_entity')),
    ('voice_actor', (SELECT count(*) FROM entities),
        (SELECT count(*) FROM staged_entities WHERE master = 'voice_actor')),
    ('anime_company', (SELECT count(*) FROM anime_companies), (SELECT count(*) FROM load_credits)),
    ('anime_character', (SELECT count(*) FROM anime_characters), (SELECT count(*) FROM load_characters)),
    ('anime_voice_actor', (SELECT count(*) FROM anime_voice_actors), (SELECT count(*) FROM load_voice_actors))
) audit(table_name, source_rows, stored_rows)
