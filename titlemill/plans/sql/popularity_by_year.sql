SELECT row_number() OVER (ORDER BY year)::INTEGER AS place, year, count(*) AS titles,
       avg(log_members) AS avg_log_members
FROM export_features
WHERE year IS NOT NULL
GROUP BY year
