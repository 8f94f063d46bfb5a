SELECT type, count(*) AS n, max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
       min(log_members) FILTER (inside) AS whisker_low, max(log_members) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM fenced_titles
GROUP BY type
