-- Each distinct case date in the job's four text forms.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH days AS (SELECT DISTINCT CAST(case_ts AS DATE) AS case_date FROM cases WHERE case_ts IS NOT NULL)
SELECT case_date, strftime(case_date, '%d/%m/%Y') AS dmy_slash, strftime(case_date, '%Y-%m-%d') AS iso,
       strftime(case_date, '%Y%m%d') AS compact, strftime(case_date, '%d-%m-%Y') AS dmy_dash
FROM days
