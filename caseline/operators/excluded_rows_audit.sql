-- Joined rows of 2024-01-08 .. 2024-01-14 the report rejects, with the first rejecting rule.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH pairs AS (
  SELECT c.case_id, c.class_code, c.title, i.case_type, i.address,
         coalesce(rtrim(lower(c.class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00'), false) AS p2,
         coalesce(rtrim(lower(i.case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg'), false) AS p4,
         coalesce(NOT starts_with(lower(i.case_type), 'henvist til ny ansøgningstype i bom'), false) AS p5,
         coalesce(lower(trim(c.title, ' ')) <> 'plansager', false) AS p6,
         coalesce(NOT (lower(c.title) LIKE '%henvist til%ansøgningstype%'), false) AS p7,
         coalesce(NOT (lower(c.title) LIKE '%fejloprettet%' OR lower(c.title) LIKE '%testsag%'), false) AS p8,
         coalesce(lower(trim(c.title, ' ')) NOT LIKE 'bbr erhvervsindsats', false) AS p9,
         i.address IS NOT NULL AS p10
  FROM cases c JOIN case_info i ON c.case_id = i.case_id
  WHERE c.case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND c.case_ts <= TIMESTAMP '2024-01-14 00:00:00'
),
cand AS (
  SELECT p.*, f.field_value,
         CASE WHEN f.case_id IS NULL THEN true ELSE coalesce(rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser'), false) END AS p3
  FROM pairs p LEFT JOIN case_fields f ON p.case_id = f.case_id
)
SELECT case_id, class_code, case_type, title, field_value,
       CAST(CASE WHEN NOT p2 THEN 2 WHEN NOT p3 THEN 3 WHEN NOT p4 THEN 4 WHEN NOT p5 THEN 5 WHEN NOT p6 THEN 6
                 WHEN NOT p7 THEN 7 WHEN NOT p8 THEN 8 WHEN NOT p9 THEN 9 WHEN NOT p10 THEN 10 END AS INTEGER) AS first_rule
FROM cand
WHERE NOT (p2 AND p3 AND p4 AND p5 AND p6 AND p7 AND p8 AND p9 AND p10)
