SELECT anime_id, character_id, person_id, bool_or(language_key = 'japanese') AS is_japanese
FROM appearance_rows JOIN casting_rows USING (character_id)
GROUP BY ALL
