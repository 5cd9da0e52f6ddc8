-- The cases table as stored, every row.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, case_number, case_ts, class_code, title, loaded_at FROM cases
