-- Per Monday run, the report rows it missed because they reached the extract after its
-- 06:00 run. DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH c AS (
  SELECT * FROM cases
  WHERE case_ts IS NOT NULL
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
  SELECT DISTINCT c.case_id, c.case_number, c.case_ts, c.title, i.case_type, i.address, CASE WHEN c.case_ts = CAST(CAST(c.case_ts AS DATE) AS TIMESTAMP)
       THEN CAST(CAST(c.case_ts AS DATE) AS DATE) + CAST(7 - ((isodow(CAST(c.case_ts AS DATE)) - 1) % 7) AS INTEGER)
       ELSE CAST(CAST(c.case_ts AS DATE) + 1 AS DATE) + CAST(7 - ((isodow(CAST(c.case_ts AS DATE) + 1) - 1) % 7) AS INTEGER) END AS run_date
  FROM c
  JOIN i ON c.case_id = i.case_id
  LEFT JOIN case_fields f ON c.case_id = f.case_id
  WHERE f.case_id IS NULL OR rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser')
),
cleaned AS (
  SELECT run_date, trim(case_number, ' ') AS case_number,
         CAST(case_ts AS DATE) AS case_date,
         trim(case_type, ' ') AS case_type,
         replace(coalesce(address, ''), '  ', ' ') AS address,
         trim(title, ' ') AS title
  FROM kept
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_date, case_date, rtrim(lower(case_number), ' '), rtrim(lower(case_type), ' '),
                 rtrim(lower(address), ' '), rtrim(lower(title), ' ')
    ORDER BY case_number NULLS FIRST, case_type NULLS FIRST, address NULLS FIRST, title NULLS FIRST
  ) AS rn
  FROM cleaned
),
report AS (
  SELECT run_date, case_number, case_date, case_type, address, title FROM ranked WHERE rn = 1
),
c_seen AS (
  SELECT * FROM cases
  WHERE loaded_at <= CAST(CASE WHEN case_ts = CAST(CAST(case_ts AS DATE) AS TIMESTAMP)
         THEN CAST(CAST(case_ts AS DATE) AS DATE) + CAST(7 - ((isodow(CAST(case_ts AS DATE)) - 1) % 7) AS INTEGER)
         ELSE CAST(CAST(case_ts AS DATE) + 1 AS DATE) + CAST(7 - ((isodow(CAST(case_ts AS DATE) + 1) - 1) % 7) AS INTEGER) END AS TIMESTAMP) + INTERVAL 6 HOURS
    AND case_ts IS NOT NULL
    AND rtrim(lower(class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00')
    AND lower(trim(title, ' ')) <> 'plansager'
    AND NOT (lower(title) LIKE '%henvist til%ansøgningstype%')
    AND NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%')
    AND lower(trim(title, ' ')) NOT LIKE 'bbr erhvervsindsats'
),
i_seen AS (
  SELECT * FROM case_info
  WHERE rtrim(lower(case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
    AND NOT starts_with(lower(case_type), 'henvist til ny ansøgningstype i bom')
    AND address IS NOT NULL
),
kept_seen AS (
  SELECT DISTINCT c.case_id, c.case_number, c.case_ts, c.title, i.case_type, i.address, CASE WHEN c.case_ts = CAST(CAST(c.case_ts AS DATE) AS TIMESTAMP)
       THEN CAST(CAST(c.case_ts AS DATE) AS DATE) + CAST(7 - ((isodow(CAST(c.case_ts AS DATE)) - 1) % 7) AS INTEGER)
       ELSE CAST(CAST(c.case_ts AS DATE) + 1 AS DATE) + CAST(7 - ((isodow(CAST(c.case_ts AS DATE) + 1) - 1) % 7) AS INTEGER) END AS run_date
  FROM c_seen c
  JOIN i_seen i ON c.case_id = i.case_id
  LEFT JOIN case_fields f ON c.case_id = f.case_id
  WHERE f.case_id IS NULL OR rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser')
),
cleaned_seen AS (
  SELECT run_date, trim(case_number, ' ') AS case_number,
         CAST(case_ts AS DATE) AS case_date,
         trim(case_type, ' ') AS case_type,
         replace(coalesce(address, ''), '  ', ' ') AS address,
         trim(title, ' ') AS title
  FROM kept_seen
),
ranked_seen AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_date, case_date, rtrim(lower(case_number), ' '), rtrim(lower(case_type), ' '),
                 rtrim(lower(address), ' '), rtrim(lower(title), ' ')
    ORDER BY case_number NULLS FIRST, case_type NULLS FIRST, address NULLS FIRST, title NULLS FIRST
  ) AS rn
  FROM cleaned_seen
),
report_seen AS (
  SELECT run_date, case_number, case_date, case_type, address, title FROM ranked_seen WHERE rn = 1
)
SELECT run_date, case_number, case_date, case_type, address, title FROM report
EXCEPT
SELECT run_date, case_number, case_date, case_type, address, title FROM report_seen
