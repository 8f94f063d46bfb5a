SELECT anime_id, title, score, members, type, episodes, start_date, popularity,
       count(DISTINCT genre_id) AS genre_count,
       count(DISTINCT company_id) AS company_count,
       count(DISTINCT company_id) FILTER (lower(strip_accents(role)) = 'studio') AS studio_count,
       count(DISTINCT company_id) FILTER (lower(strip_accents(role)) = 'producer') AS producer_count,
       count(DISTINCT person_id) AS voice_actor_count,
       count(DISTINCT person_id) FILTER (lower(strip_accents(language)) = 'japanese') AS japanese_va_count
FROM load_titles
LEFT JOIN (FROM load_genres UNION ALL BY NAME FROM load_credits UNION ALL BY NAME FROM load_voice_actors)
    USING (anime_id)
GROUP BY ALL
