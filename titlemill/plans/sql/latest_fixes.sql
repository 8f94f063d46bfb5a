-- The last usable correction of each title's start date.
SELECT anime_id, arg_max(try_cast(start_date AS DATE), fix_no) AS fixed_date
FROM date_fixes
WHERE start_date SIMILAR TO '$date' AND start_date >= '0001' AND try_cast(start_date AS DATE) IS NOT NULL
GROUP BY anime_id
