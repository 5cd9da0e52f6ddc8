-- Case numbers and titles with U+0020 stripped from both ends.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, trim(case_number, ' ') AS case_number, trim(title, ' ') AS title FROM cases
