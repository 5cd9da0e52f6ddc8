-- Each detail row marked by whether its case type is outside the excluded types.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, case_type,
       rtrim(lower(case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg') AS passes
FROM case_info
