-- Each case row with each custom field row; cases without fields get one row.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT c.case_id, c.case_ts, (f.case_id IS NOT NULL) AS has_field, f.field_name, f.field_value
FROM cases c LEFT JOIN case_fields f ON c.case_id = f.case_id
