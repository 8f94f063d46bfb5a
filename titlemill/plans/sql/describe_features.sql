WITH names AS (
    SELECT unnest([
        'score', 'members', 'episodes', 'popularity', 'genre_count', 'company_count', 'studio_count', 'producer_count',
        'voice_actor_count', 'japanese_va_count', 'year', 'log_members'
    ]) AS name
), cells AS (
    UNPIVOT (SELECT COLUMNS(* EXCLUDE (title, type, start_date))::DOUBLE FROM export_features) ON COLUMNS(*)
)
SELECT name AS column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, median(value) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM names LEFT JOIN cells USING (name)
GROUP BY name
