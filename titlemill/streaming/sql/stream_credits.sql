SELECT anime_id, company_id, role,
       CASE WHEN company_id NOT IN (SELECT company_id FROM load_companies) THEN 'unknown_company'
            WHEN anime_id IN (SELECT anime_id FROM title_rows WHERE accepted) THEN 'stored'
            ELSE 'waiting' END AS status
FROM credit_rows
QUALIFY row_number() OVER (PARTITION BY anime_id, company_id, role_key ORDER BY line_no) = 1
