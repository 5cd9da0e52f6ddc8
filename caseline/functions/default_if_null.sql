-- Addresses with null read as the empty string.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, coalesce(address, '') AS address FROM case_info
