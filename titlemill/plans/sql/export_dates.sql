SELECT export_date FROM anime UNION SELECT export_date FROM anime_genres UNION SELECT export_date FROM entities
UNION SELECT export_date FROM anime_companies UNION SELECT export_date FROM anime_characters
UNION SELECT export_date FROM anime_voice_actors
