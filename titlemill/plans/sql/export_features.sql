SELECT f.* REPLACE (coalesce(fixed_date, start_date) AS start_date),
       year(coalesce(fixed_date, f.start_date))::INTEGER AS year,
       CASE WHEN members >= 0 THEN ln(1 + members::DOUBLE) END AS log_members
FROM build_features f LEFT JOIN latest_fixes USING (anime_id)
