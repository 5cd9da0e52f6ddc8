-- Each case row marked by the inclusive window 2024-01-08 .. 2024-01-14.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, case_ts, (case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND case_ts <= TIMESTAMP '2024-01-14 00:00:00') AS passes FROM cases
