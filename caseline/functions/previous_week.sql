-- Each distinct case date with the date seven days earlier and its ISO week.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH days AS (SELECT DISTINCT CAST(case_ts AS DATE) AS case_date FROM cases WHERE case_ts IS NOT NULL)
SELECT case_date, CAST(case_date - 7 AS DATE) AS prev_date, CAST(week(case_date - 7) AS INTEGER) AS prev_week FROM days
