-- Case rows loaded after the Monday 06:00 run that should have reported them.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH r AS (
  SELECT case_id, case_ts, loaded_at, CASE WHEN case_ts = CAST(CAST(case_ts AS DATE) AS TIMESTAMP)
       THEN CAST(CAST(case_ts AS DATE) AS DATE) + CAST(7 - ((isodow(CAST(case_ts AS DATE)) - 1) % 7) AS INTEGER)
       ELSE CAST(CAST(case_ts AS DATE) + 1 AS DATE) + CAST(7 - ((isodow(CAST(case_ts AS DATE) + 1) - 1) % 7) AS INTEGER) END AS run_date FROM cases WHERE case_ts IS NOT NULL
),
d AS (SELECT *, CAST(run_date AS TIMESTAMP) + INTERVAL 6 HOURS AS due FROM r)
SELECT case_id, case_ts, loaded_at, run_date,
       CAST(floor((epoch_us(loaded_at) - epoch_us(due)) / 86400000000.0) AS INTEGER) AS days_late
FROM d WHERE loaded_at > due
