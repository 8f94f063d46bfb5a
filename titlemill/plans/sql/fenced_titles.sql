-- Titles with the quartiles and box-plot fences of their type's log audience.
SELECT *, quantile_cont(log_members, [0.25, 0.5, 0.75]) OVER (PARTITION BY type) AS q,
       q[1] - 1.5 * (q[3] - q[1]) AS fence_low, q[3] + 1.5 * (q[3] - q[1]) AS fence_high,
       log_members BETWEEN fence_low AND fence_high AS inside
FROM measured_titles
WHERE members >= 0 AND type IS NOT NULL
