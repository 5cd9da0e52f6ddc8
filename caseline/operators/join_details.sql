-- Each case row with each detail row; cases without details get one row.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT c.case_id, c.case_number, c.case_ts, c.title, (i.case_id IS NOT NULL) AS has_info, i.case_type, i.address
FROM cases c LEFT JOIN case_info i ON c.case_id = i.case_id
