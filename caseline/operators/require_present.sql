-- Each detail row marked by whether it has an address.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, address, address IS NOT NULL AS passes FROM case_info
