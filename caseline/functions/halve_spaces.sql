-- Addresses with each pair of spaces replaced by one in a single pass.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, replace(address, '  ', ' ') AS address FROM case_info
