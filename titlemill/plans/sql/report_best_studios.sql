SELECT row_number() OVER (ORDER BY sum(score * 100) / count(*) DESC, min(name) NULLS LAST)::INTEGER AS place,
       min(name) AS name, count(*) AS cnt, avg(score) AS avg_score
FROM studio_credits JOIN load_companies c USING (company_id) JOIN load_titles USING (anime_id)
WHERE score IS NOT NULL
GROUP BY lower(strip_accents(c.name))
HAVING count(*) >= 10
QUALIFY place <= 15
