SELECT row_number() OVER (ORDER BY genre_count)::INTEGER AS place,
       genre_count, count(*) AS cnt, avg(score) AS avg_score, avg(members) AS avg_members
FROM build_features
WHERE score IS NOT NULL
GROUP BY genre_count
