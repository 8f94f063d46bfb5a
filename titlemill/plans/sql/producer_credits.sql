SELECT anime_id, company_id FROM load_credits WHERE lower(strip_accents(role)) = 'producer'
