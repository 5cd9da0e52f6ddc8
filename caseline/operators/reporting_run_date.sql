-- Each dated case row with the Monday run whose window first covers it.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, case_ts, CASE WHEN case_ts = CAST(CAST(case_ts AS DATE) AS TIMESTAMP)
       THEN CAST(CAST(case_ts AS DATE) AS DATE) + CAST(7 - ((isodow(CAST(case_ts AS DATE)) - 1) % 7) AS INTEGER)
       ELSE CAST(CAST(case_ts AS DATE) + 1 AS DATE) + CAST(7 - ((isodow(CAST(case_ts AS DATE) + 1) - 1) % 7) AS INTEGER) END AS run_date
FROM cases WHERE case_ts IS NOT NULL
