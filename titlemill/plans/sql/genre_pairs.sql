WITH links AS (SELECT *, count(*) OVER (PARTITION BY genre_id) AS size FROM load_genres)
SELECT a.genre_name AS genre_a, b.genre_name AS genre_b, count(*) AS titles,
       count(*) * (SELECT count(DISTINCT anime_id) FROM links) / (a.size * b.size) AS lift,
       avg(log_members) AS avg_log_members
FROM links a JOIN links b USING (anime_id) JOIN measured_titles USING (anime_id)
WHERE a.genre_name < b.genre_name
GROUP BY a.genre_name, b.genre_name, a.size, b.size
HAVING titles >= 10
