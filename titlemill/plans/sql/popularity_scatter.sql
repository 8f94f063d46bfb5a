SELECT name AS feature, value AS x, floor(log_members / 0.25)::INTEGER AS y_bin, count(*) AS titles
FROM (UNPIVOT (FROM export_features WHERE members >= 0) ON genre_count, producer_count)
GROUP BY ALL
