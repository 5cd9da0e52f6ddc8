-- Rows and distinct cases per case type as printed, ignoring case.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT lower(trim(case_type, ' ')) AS type_key, count(*) AS rows, count(DISTINCT case_id) AS cases
FROM case_info GROUP BY 1
