SELECT anime_id, title, type, members, raw_start_date, fixed_date
FROM first_listings LEFT JOIN latest_fixes USING (anime_id)
WHERE start_date IS NULL
