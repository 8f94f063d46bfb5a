SELECT company_id, name, count(anime_id) AS titles,
       (SELECT count(*) FROM studio_credits s WHERE s.company_id = c.company_id) AS studio_titles,
       (SELECT count(*) FROM producer_credits p WHERE p.company_id = c.company_id) AS producer_titles,
       min(year) AS first_year, max(year) AS last_year, avg(score) AS avg_score, avg(log_members) AS avg_log_members,
       first(anime_id ORDER BY members DESC, anime_id) FILTER (members IS NOT NULL) AS top_anime_id
FROM load_companies c
LEFT JOIN (SELECT DISTINCT company_id, anime_id FROM load_credits) USING (company_id)
LEFT JOIN measured_titles USING (anime_id)
GROUP BY company_id, name
