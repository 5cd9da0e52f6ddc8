-- Per excluded custom-field value, the 2024-01-08 .. 2024-12-29 cases it alone keeps out.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH c AS (
  SELECT DISTINCT case_id FROM cases
  WHERE case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND case_ts <= TIMESTAMP '2024-12-29 00:00:00'
    AND rtrim(lower(class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00')
    AND lower(trim(title, ' ')) <> 'plansager'
    AND NOT (lower(title) LIKE '%henvist til%ansøgningstype%')
    AND NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%')
    AND lower(trim(title, ' ')) NOT LIKE 'bbr erhvervsindsats'
),
i AS (
  SELECT DISTINCT case_id FROM case_info
  WHERE rtrim(lower(case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
    AND NOT starts_with(lower(case_type), 'henvist til ny ansøgningstype i bom')
    AND address IS NOT NULL
),
per_case AS (
  SELECT case_id,
         bool_or(coalesce(rtrim(lower(field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser'), false)) AS allowed,
         count(DISTINCT rtrim(lower(field_value), ' ')) AS n_values,
         min(rtrim(lower(field_value), ' ')) AS value_key
  FROM case_fields GROUP BY case_id
)
SELECT p.value_key, count(*) AS cases
FROM per_case p JOIN c ON p.case_id = c.case_id JOIN i ON p.case_id = i.case_id
WHERE NOT p.allowed AND p.n_values = 1
GROUP BY p.value_key
