-- ISO week and week-year of each distinct case date.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH days AS (SELECT DISTINCT CAST(case_ts AS DATE) AS case_date FROM cases WHERE case_ts IS NOT NULL)
SELECT case_date, CAST(week(case_date) AS INTEGER) AS iso_week, CAST(isoyear(case_date) AS INTEGER) AS iso_year FROM days
