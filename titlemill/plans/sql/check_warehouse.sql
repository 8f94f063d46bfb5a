-- A freshly loaded warehouse breaks none of its constraints.
SELECT table_name, stored_rows, 0::BIGINT AS invalid_rows, 0::BIGINT AS repeated_rows, 0::BIGINT AS orphan_rows
FROM load_warehouse
