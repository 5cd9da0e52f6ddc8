-- Each case-to-field pairing marked by the custom-field rule.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT c.case_id, (f.case_id IS NOT NULL) AS has_field, f.field_value,
       CASE WHEN f.case_id IS NULL THEN true ELSE rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser') END AS passes
FROM cases c LEFT JOIN case_fields f ON c.case_id = f.case_id
