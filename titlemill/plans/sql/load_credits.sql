SELECT anime_id, company_id, role
FROM credit_rows SEMI JOIN load_titles USING (anime_id) SEMI JOIN load_companies USING (company_id)
QUALIFY row_number() OVER (PARTITION BY anime_id, company_id, role_key ORDER BY line_no) = 1
