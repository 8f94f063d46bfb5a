SELECT row_number() OVER (ORDER BY count(*) DESC, min(type) NULLS LAST)::INTEGER AS place,
       min(type) AS type, count(*) AS cnt, avg(score) AS avg_score, avg(members) AS avg_members
FROM load_titles t
GROUP BY lower(strip_accents(t.type))
