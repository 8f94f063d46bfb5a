-- Complete company credits.
SELECT line_no, export_date, anime_id, company_id, left(role, 50) AS role,
       lower(strip_accents(left(role, 50))) AS role_key
FROM anime_companies
WHERE anime_id IS NOT NULL AND company_id IS NOT NULL AND role NOT IN $markers
