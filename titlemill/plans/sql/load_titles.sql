SELECT * EXCLUDE (line_no, export_date, raw_start_date, accepted) FROM first_listings
