-- Each case row marked by whether its code is outside the excluded codes.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, class_code, rtrim(lower(class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00') AS passes FROM cases
