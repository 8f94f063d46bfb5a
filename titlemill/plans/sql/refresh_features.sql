WITH counts AS (
    SELECT export_date, anime_id,
           count(DISTINCT genre_key) AS genre_count,
           count(DISTINCT company_id) AS company_count,
           count(DISTINCT company_id) FILTER (role_key = 'studio') AS studio_count,
           count(DISTINCT company_id) FILTER (role_key = 'producer') AS producer_count,
           count(DISTINCT person_id) AS voice_actor_count,
           count(DISTINCT person_id) FILTER (language_key = 'japanese') AS japanese_va_count
    FROM export_dates JOIN links_since ON since <= export_date
    GROUP BY ALL
), titles AS (
    SELECT d.export_date, anime_id, title, score, members, type, episodes, start_date, popularity
    FROM export_dates d JOIN titles_by_export t ON t.export_date <= d.export_date
    QUALIFY row_number() OVER (PARTITION BY d.export_date, anime_id ORDER BY t.export_date DESC) = 1
), rebuilt AS (
    SELECT titles.*, coalesce(COLUMNS('.*_count'), 0) FROM titles LEFT JOIN counts USING (export_date, anime_id)
), compared AS (
    SELECT *, lag(figures) OVER (PARTITION BY anime_id ORDER BY export_date) AS earlier
    FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (export_date))) AS figures FROM rebuilt)
)
SELECT export_date, if(earlier IS NULL, 'inserted', 'updated') AS outcome, * EXCLUDE (export_date, figures, earlier)
FROM compared
WHERE figures IS DISTINCT FROM earlier
