-- Every passing case x detail x field combination, 2024-01-08 .. 2024-12-29, repeats kept.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH c AS (
  SELECT * FROM cases WHERE case_ts >= TIMESTAMP '2024-01-08 00:00:00' AND case_ts <= TIMESTAMP '2024-12-29 00:00:00'
    AND rtrim(lower(class_code), ' ') NOT IN ('02.00.20', '01.02.05', '01.04.00')
    AND lower(trim(title, ' ')) <> 'plansager'
    AND NOT (lower(title) LIKE '%henvist til%ansøgningstype%')
    AND NOT (lower(title) LIKE '%fejloprettet%' OR lower(title) LIKE '%testsag%')
    AND lower(trim(title, ' ')) NOT LIKE 'bbr erhvervsindsats'
),
i AS (
  SELECT * FROM case_info WHERE rtrim(lower(case_type), ' ') NOT IN ('stikprøvekontrol', 'aktindsigt', 'klagesager jur', 'klagesager byg')
    AND NOT starts_with(lower(case_type), 'henvist til ny ansøgningstype i bom')
    AND address IS NOT NULL
)
SELECT c.case_id, c.case_number, c.case_ts, c.class_code, c.title, i.case_type, i.address, f.field_value
FROM c
JOIN i ON c.case_id = i.case_id
LEFT JOIN case_fields f ON c.case_id = f.case_id
WHERE f.case_id IS NULL OR rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser')
