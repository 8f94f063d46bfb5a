SELECT s.company_id AS studio_id, p.company_id AS producer_id, count(*) AS titles,
       count(*) / max(studio_titles) AS studio_share, avg(score) AS avg_score, avg(log_members) AS avg_log_members
FROM (SELECT *, count(*) OVER (PARTITION BY company_id) AS studio_titles FROM studio_credits) s
JOIN producer_credits p USING (anime_id)
JOIN measured_titles USING (anime_id)
WHERE s.company_id <> p.company_id
GROUP BY ALL
HAVING titles >= 3
