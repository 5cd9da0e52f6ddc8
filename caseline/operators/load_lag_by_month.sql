-- Load delay per month of registration.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT CAST(date_trunc('month', case_ts) AS DATE) AS month,
       count(*) AS rows,
       count(*) FILTER (WHERE loaded_at - case_ts > INTERVAL 7 DAYS) AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(case_ts)) / 3600000000.0 AS max_lag_hours
FROM cases WHERE case_ts IS NOT NULL GROUP BY 1
