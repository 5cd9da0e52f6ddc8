-- Quarantined rows of the three extracts, with table and reason.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH g AS (
  SELECT case_id, case_ts, count(*) AS n FROM cases
  GROUP BY case_id, case_number, case_ts, class_code, title, loaded_at
),
known AS (SELECT DISTINCT case_id FROM cases)
SELECT 'cases' AS table_name, case_id, 'repeated row' AS reason FROM g, range(n - 1)
UNION ALL
SELECT 'cases', case_id, 'no case date' FROM g WHERE case_ts IS NULL
UNION ALL
SELECT 'case_info', case_id, 'unknown case' FROM case_info WHERE case_id NOT IN (SELECT case_id FROM known)
UNION ALL
SELECT 'case_fields', case_id, 'unknown case' FROM case_fields WHERE case_id NOT IN (SELECT case_id FROM known)
