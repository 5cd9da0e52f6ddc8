-- Badly shaped detail addresses per month of registration and first problem.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH dated AS (
  SELECT DISTINCT case_id, CAST(date_trunc('month', case_ts) AS DATE) AS month
  FROM cases WHERE case_ts IS NOT NULL
),
flagged AS (
  SELECT i.case_id, d.month,
         CASE WHEN i.address IS NULL THEN 'missing'
              WHEN trim(i.address, ' ') = '' THEN 'blank'
              WHEN regexp_matches(i.address, '\pM') THEN 'decomposed letters'
              WHEN contains(i.address, '  ') THEN 'repeated spaces'
              WHEN i.address <> trim(i.address, ' ') THEN 'outer spaces'
              WHEN i.address = upper(i.address) AND regexp_matches(i.address, '\pL') THEN 'upper case'
              WHEN NOT regexp_matches(i.address, ', [0-9]{4} \S') THEN 'no postcode'
              WHEN length(i.address) > 200 THEN 'too long'
         END AS problem
  FROM case_info i JOIN dated d ON i.case_id = d.case_id
)
SELECT month, problem, count(*) AS rows, count(DISTINCT case_id) AS cases
FROM flagged WHERE problem IS NOT NULL
GROUP BY month, problem
