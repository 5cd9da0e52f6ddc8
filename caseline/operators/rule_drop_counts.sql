-- Per rule 2..10: joined rows of 2024-01-08 .. 2024-12-29 it rejects, and rows it alone rejects.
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
  WHERE c.case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND c.case_ts <= TIMESTAMP '2024-12-29 00:00:00'
),
cand AS (
  SELECT p.*, f.field_value,
         CASE WHEN f.case_id IS NULL THEN true ELSE coalesce(rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser'), false) END AS p3
  FROM pairs p LEFT JOIN case_fields f ON p.case_id = f.case_id
),
v AS (
  SELECT p2, p3, p4, p5, p6, p7, p8, p9, p10,
         (CASE WHEN p2 THEN 0 ELSE 1 END + CASE WHEN p3 THEN 0 ELSE 1 END + CASE WHEN p4 THEN 0 ELSE 1 END
          + CASE WHEN p5 THEN 0 ELSE 1 END + CASE WHEN p6 THEN 0 ELSE 1 END + CASE WHEN p7 THEN 0 ELSE 1 END
          + CASE WHEN p8 THEN 0 ELSE 1 END + CASE WHEN p9 THEN 0 ELSE 1 END + CASE WHEN p10 THEN 0 ELSE 1 END) AS nfail
  FROM cand
),
u AS (
  SELECT 2 AS rule, NOT p2 AS f, nfail FROM v UNION ALL SELECT 3, NOT p3, nfail FROM v
  UNION ALL SELECT 4, NOT p4, nfail FROM v UNION ALL SELECT 5, NOT p5, nfail FROM v
  UNION ALL SELECT 6, NOT p6, nfail FROM v UNION ALL SELECT 7, NOT p7, nfail FROM v
  UNION ALL SELECT 8, NOT p8, nfail FROM v UNION ALL SELECT 9, NOT p9, nfail FROM v
  UNION ALL SELECT 10, NOT p10, nfail FROM v
)
SELECT CAST(r.rule AS INTEGER) AS rule,
       coalesce(sum(CASE WHEN u.f THEN 1 ELSE 0 END), 0)::BIGINT AS failed,
       coalesce(sum(CASE WHEN u.f AND u.nfail = 1 THEN 1 ELSE 0 END), 0)::BIGINT AS only
FROM (SELECT unnest(range(2, 11)) AS rule) r LEFT JOIN u ON u.rule = r.rule
GROUP BY r.rule
