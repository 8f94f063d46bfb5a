SELECT count(*) AS n, max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
       min(log_members) FILTER (inside) AS whisker_low, max(log_members) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS outliers
FROM (
    SELECT log_members, quantile_cont(log_members, [0.25, 0.5, 0.75]) OVER () AS q,
           log_members BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM measured_titles
    WHERE members >= 0
)
