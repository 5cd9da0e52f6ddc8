-- Each distinct case date with the Sunday strictly before it.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH days AS (SELECT DISTINCT CAST(case_ts AS DATE) AS case_date FROM cases WHERE case_ts IS NOT NULL)
SELECT case_date, CAST(case_date - CAST(isodow(case_date) % 7 + CASE WHEN isodow(case_date) = 7 THEN 7 ELSE 0 END AS INTEGER) AS DATE) AS window_end FROM days
