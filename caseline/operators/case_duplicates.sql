-- Case ids found in two or more rows, with copies and distinct versions.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH v AS (
  SELECT case_id, case_number, case_ts, class_code, title, loaded_at, count(*) AS n
  FROM cases GROUP BY ALL
)
SELECT case_id, sum(n)::BIGINT AS copies, count(*) AS versions FROM v GROUP BY case_id HAVING sum(n) >= 2
