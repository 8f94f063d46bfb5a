SELECT genre_name, count(*) AS titles, count(score) AS scored_titles, avg(score) AS avg_score,
       avg(log_members) AS avg_log_members, median(members::DOUBLE) FILTER (members >= 0) AS median_members,
       count(*) / (SELECT count(*) FROM load_titles) AS title_share
FROM load_genres JOIN measured_titles USING (anime_id)
GROUP BY genre_name
