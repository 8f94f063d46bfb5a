-- Loaded titles with their year and log audience.
SELECT *, year(start_date)::INTEGER AS year, CASE WHEN members >= 0 THEN ln(1 + members::DOUBLE) END AS log_members
FROM load_titles
