-- Each case row marked by whether its title contains neither excluded term.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, title, NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%') AS passes FROM cases
