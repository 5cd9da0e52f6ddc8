-- The report's comparison keys of case type and address.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, case_type, rtrim(lower(case_type), ' ') AS type_key, rtrim(lower(address), ' ') AS address_key FROM case_info
