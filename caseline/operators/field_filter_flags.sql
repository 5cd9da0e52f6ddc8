-- Per case with custom fields: row count and whether any row allows the case.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT f.case_id, count(*) AS field_rows, bool_or(coalesce(rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser'), false)) AS allowed
FROM case_fields f GROUP BY f.case_id
