-- The weekly new-cases report as stored Spark SQL. :date_from and :date_to are named
-- parameter markers, bound as DATE values at run time; the text is never edited.
-- {cases}, {case_info} and {case_fields} stand for the three tables; Spark substitutes
-- session-local view names for them.
WITH c AS (
  SELECT case_id, case_number, case_ts, title
  FROM {cases}
  WHERE case_ts >= CAST(:date_from AS TIMESTAMP_NTZ)
    AND case_ts <= CAST(:date_to AS TIMESTAMP_NTZ)
    AND NOT rtrim(lower(class_code)) IN ('02.00.20', '01.02.05', '01.04.00')
    AND lower(trim(title)) <> 'plansager'
    AND NOT lower(title) LIKE '%henvist til%ansøgningstype%'
    AND NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%')
    AND NOT lower(trim(title)) LIKE 'bbr erhvervsindsats'
),
i AS (
  SELECT case_id, case_type, address
  FROM {case_info}
  WHERE NOT rtrim(lower(case_type)) IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
    AND NOT startswith(lower(case_type), 'henvist til ny ansøgningstype i bom')
    AND address IS NOT NULL
),
blocked AS (
  SELECT case_id
  FROM {case_fields}
  GROUP BY case_id
  HAVING NOT bool_or(coalesce(NOT rtrim(lower(field_value)) IN ('aktindsigt', 'juridisk', 'adresser'), false))
),
cleaned AS (
  SELECT trim(c.case_number) AS case_number,
         CAST(c.case_ts AS DATE) AS case_date,
         trim(i.case_type) AS case_type,
         replace(coalesce(i.address, ''), '  ', ' ') AS address,
         trim(c.title) AS title
  FROM c
  JOIN i ON c.case_id = i.case_id
  LEFT ANTI JOIN blocked b ON c.case_id = b.case_id
),
grouped AS (
  SELECT min(struct(case_number, case_date, case_type, address, title)) AS least
  FROM cleaned
  GROUP BY case_date, rtrim(lower(case_number)), rtrim(lower(case_type)),
           rtrim(lower(address)), rtrim(lower(title))
)
SELECT least.case_number, least.case_date, least.case_type, least.address, least.title
FROM grouped
ORDER BY case_date, case_number, case_type, address, title
