-- Each distinct case date, as a run date, with the name of its report.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH days AS (SELECT DISTINCT CAST(case_ts AS DATE) AS case_date FROM cases WHERE case_ts IS NOT NULL)
SELECT case_date AS run_date,
       strftime(case_date, '%Y%m%d') || ' Byggesager fra uge ' || CAST(week(case_date - 7) AS VARCHAR) || ' ' || CAST(year(case_date) AS VARCHAR) AS report_name
FROM days
