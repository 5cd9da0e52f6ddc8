-- Display width of each report column, 2024-01-08 .. 2024-12-29.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH c AS (
  SELECT * FROM cases
  WHERE case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND case_ts <= TIMESTAMP '2024-12-29 00:00:00'
    AND rtrim(lower(class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00')
    AND lower(trim(title, ' ')) <> 'plansager'
    AND NOT (lower(title) LIKE '%henvist til%ansøgningstype%')
    AND NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%')
    AND lower(trim(title, ' ')) NOT LIKE 'bbr erhvervsindsats'
),
i AS (
  SELECT * FROM case_info
  WHERE rtrim(lower(case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
    AND NOT starts_with(lower(case_type), 'henvist til ny ansøgningstype i bom')
    AND address IS NOT NULL
),
kept AS (
  SELECT DISTINCT c.case_id, c.case_number, c.case_ts, c.title, i.case_type, i.address
  FROM c
  JOIN i ON c.case_id = i.case_id
  LEFT JOIN case_fields f ON c.case_id = f.case_id
  WHERE f.case_id IS NULL OR rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser')
),
cleaned AS (
  SELECT trim(case_number, ' ') AS case_number,
         CAST(case_ts AS DATE) AS case_date,
         trim(case_type, ' ') AS case_type,
         replace(coalesce(address, ''), '  ', ' ') AS address,
         trim(title, ' ') AS title
  FROM kept
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY case_date, rtrim(lower(case_number), ' '), rtrim(lower(case_type), ' '),
                 rtrim(lower(address), ' '), rtrim(lower(title), ' ')
    ORDER BY case_number NULLS FIRST, case_type NULLS FIRST, address NULLS FIRST, title NULLS FIRST
  ) AS rn
  FROM cleaned
),
report AS (
  SELECT case_number, case_date, case_type, address, title FROM ranked WHERE rn = 1
),
w AS (
  SELECT max(length(coalesce(case_number, 'None'))) AS w1,
         max(length(coalesce(CAST(case_date AS VARCHAR), 'None'))) AS w2,
         max(length(coalesce(case_type, 'None'))) AS w3,
         max(length(coalesce(address, 'None'))) AS w4,
         max(length(coalesce(title, 'None'))) AS w5
  FROM report
)
SELECT 1 AS position, 'Sagsnummer' AS header, CAST(greatest(coalesce(w1, 0), 10) + 2 AS INTEGER) AS width FROM w
UNION ALL SELECT 2, 'Sagsdato', CAST(greatest(coalesce(w2, 0), 8) + 2 AS INTEGER) FROM w
UNION ALL SELECT 3, 'Sagsart', CAST(greatest(coalesce(w3, 0), 7) + 2 AS INTEGER) FROM w
UNION ALL SELECT 4, 'Adresse', CAST(greatest(coalesce(w4, 0), 7) + 2 AS INTEGER) FROM w
UNION ALL SELECT 5, 'Titel', CAST(greatest(coalesce(w5, 0), 5) + 2 AS INTEGER) FROM w
