-- Each case row's registration date.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, case_ts, CAST(case_ts AS DATE) AS case_date FROM cases
