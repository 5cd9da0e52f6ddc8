-- Rows and distinct cases per custom field name and folded value.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT field_name, rtrim(lower(field_value), ' ') AS value_key, count(*) AS rows, count(DISTINCT case_id) AS cases
FROM case_fields GROUP BY 1, 2
