-- 26 weekly runs from cursor 2024-01-08, the first on Monday 2024-01-15: each run reports
-- [cursor, Sunday before it] and leaves the latest reported date as the next cursor.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH RECURSIVE c AS (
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
  SELECT DISTINCT c.case_id, c.case_number, c.case_ts, c.title, i.case_type, i.address
  FROM c
  JOIN i ON c.case_id = i.case_id
  LEFT JOIN case_fields f ON c.case_id = f.case_id
  WHERE f.case_id IS NULL OR rtrim(lower(f.field_value), ' ') NOT IN ('aktindsigt', 'juridisk', 'adresser')
),
chain(k, cursor_in) AS (
  SELECT 0, DATE '2024-01-08'
  UNION ALL
  SELECT chain.k + 1,
         coalesce((SELECT max(CAST(kept.case_ts AS DATE)) FROM kept
                   WHERE kept.case_ts >= CAST(chain.cursor_in AS TIMESTAMP)
                     AND kept.case_ts <= CAST(DATE '2024-01-14' + 7 * chain.k AS TIMESTAMP)),
                  chain.cursor_in)
  FROM chain WHERE chain.k < 25
),
runs AS (
  SELECT k, CAST(DATE '2024-01-15' + 7 * k AS DATE) AS run_date, cursor_in,
         CAST(DATE '2024-01-14' + 7 * k AS DATE) AS window_end
  FROM chain
),
cleaned AS (
  SELECT r.run_date, r.cursor_in,
         trim(kept.case_number, ' ') AS case_number,
         CAST(kept.case_ts AS DATE) AS case_date,
         trim(kept.case_type, ' ') AS case_type,
         replace(coalesce(kept.address, ''), '  ', ' ') AS address,
         trim(kept.title, ' ') AS title
  FROM runs r JOIN kept
    ON kept.case_ts >= CAST(r.cursor_in AS TIMESTAMP) AND kept.case_ts <= CAST(r.window_end AS TIMESTAMP)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY run_date, case_date, rtrim(lower(case_number), ' '), rtrim(lower(case_type), ' '),
                 rtrim(lower(address), ' '), rtrim(lower(title), ' ')
    ORDER BY case_number NULLS FIRST, case_type NULLS FIRST, address NULLS FIRST, title NULLS FIRST
  ) AS rn
  FROM cleaned
)
SELECT run_date, cursor_in, case_number, case_date, case_type, address, title
FROM ranked WHERE rn = 1
