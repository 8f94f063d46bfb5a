SELECT row_number() OVER (ORDER BY count(*) DESC, min(name) NULLS LAST)::INTEGER AS place, min(name) AS name,
       count(*) AS cnt
FROM studio_credits JOIN load_companies c USING (company_id)
GROUP BY lower(strip_accents(c.name))
QUALIFY place <= 10
