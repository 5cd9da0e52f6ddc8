-- Rows the 2024-01-08 .. 2024-01-14 report gained and lost between 2024-01-15 06:00 and 2024-12-31.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH c_a AS (
  SELECT * FROM (SELECT * FROM cases WHERE loaded_at <= TIMESTAMP '2024-01-15 06:00:00')
  WHERE case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND case_ts <= TIMESTAMP '2024-01-14 00:00:00'
    AND rtrim(lower(class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00')
    AND lower(trim(title, ' ')) <> 'plansager'
    AND NOT (lower(title) LIKE '%henvist til%ansøgningstype%')
    AND NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%')
    AND lower(trim(title, ' ')) NOT LIKE 'bbr erhvervsindsats'
),
i_a AS (
  SELECT * FROM case_info
  WHERE rtrim(lower(case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
    AND NOT starts_with(lower(case_type), 'henvist til ny ansøgningstype i bom')
    AND address IS NOT NULL
),
kept_a AS (
  SELECT DISTINCT c.case_id, c.case_number, c.case_ts, c.title, i.case_type, i.address
  FROM c_a c
  JOIN i_a i ON c.case_id = i.case_id
  LEFT JOIN case_fields f ON c.case_id = f.case_id
  WHERE f.case_id IS NULL OR rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser')
),
cleaned_a AS (
  SELECT trim(case_number, ' ') AS case_number,
         CAST(case_ts AS DATE) AS case_date,
         trim(case_type, ' ') AS case_type,
         replace(coalesce(address, ''), '  ', ' ') AS address,
         trim(title, ' ') AS title
  FROM kept_a
),
ranked_a AS (
  SELECT *, row_number() OVER (
    PARTITION BY case_date, rtrim(lower(case_number), ' '), rtrim(lower(case_type), ' '),
                 rtrim(lower(address), ' '), rtrim(lower(title), ' ')
    ORDER BY case_number NULLS FIRST, case_type NULLS FIRST, address NULLS FIRST, title NULLS FIRST
  ) AS rn
  FROM cleaned_a
),
report_a AS (
  SELECT case_number, case_date, case_type, address, title FROM ranked_a WHERE rn = 1
),
c_b AS (
  SELECT * FROM (SELECT * FROM cases WHERE loaded_at <= TIMESTAMP '2024-12-31 00:00:00')
  WHERE case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND case_ts <= TIMESTAMP '2024-01-14 00:00:00'
    AND rtrim(lower(class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00')
    AND lower(trim(title, ' ')) <> 'plansager'
    AND NOT (lower(title) LIKE '%henvist til%ansøgningstype%')
    AND NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%')
    AND lower(trim(title, ' ')) NOT LIKE 'bbr erhvervsindsats'
),
i_b AS (
  SELECT * FROM case_info
  WHERE rtrim(lower(case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
    AND NOT starts_with(lower(case_type), 'henvist til ny ansøgningstype i bom')
    AND address IS NOT NULL
),
kept_b AS (
  SELECT DISTINCT c.case_id, c.case_number, c.case_ts, c.title, i.case_type, i.address
  FROM c_b c
  JOIN i_b i ON c.case_id = i.case_id
  LEFT JOIN case_fields f ON c.case_id = f.case_id
  WHERE f.case_id IS NULL OR rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser')
),
cleaned_b AS (
  SELECT trim(case_number, ' ') AS case_number,
         CAST(case_ts AS DATE) AS case_date,
         trim(case_type, ' ') AS case_type,
         replace(coalesce(address, ''), '  ', ' ') AS address,
         trim(title, ' ') AS title
  FROM kept_b
),
ranked_b AS (
  SELECT *, row_number() OVER (
    PARTITION BY case_date, rtrim(lower(case_number), ' '), rtrim(lower(case_type), ' '),
                 rtrim(lower(address), ' '), rtrim(lower(title), ' ')
    ORDER BY case_number NULLS FIRST, case_type NULLS FIRST, address NULLS FIRST, title NULLS FIRST
  ) AS rn
  FROM cleaned_b
),
report_b AS (
  SELECT case_number, case_date, case_type, address, title FROM ranked_b WHERE rn = 1
)
SELECT 'added' AS change, * FROM (SELECT * FROM report_b EXCEPT SELECT * FROM report_a)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM report_a EXCEPT SELECT * FROM report_b)
