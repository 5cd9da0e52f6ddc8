-- The one-row-per-feed cursor table after the run on 2027-01-04 (run at 06:00).
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH cur AS (
  SELECT feed, set_at, cursor AS cursor_text, cursor_date, cursor_date IS NOT NULL AS readable FROM (
    SELECT feed, set_at, cursor, CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) AS cursor_date,
           row_number() OVER (PARTITION BY feed ORDER BY set_at DESC, (CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) IS NOT NULL) DESC,
                              CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) DESC NULLS LAST, cursor DESC NULLS LAST) AS rn
    FROM report_cursors
  ) WHERE rn = 1
),
c AS (
  SELECT * FROM cases
  WHERE case_ts <= TIMESTAMP '2027-01-03 00:00:00'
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
latest AS (
  SELECT f.feed, max(r.case_date) AS latest
  FROM report r JOIN cur f ON f.readable AND f.cursor_date <= DATE '2027-01-03' AND r.case_date >= f.cursor_date
  GROUP BY f.feed
)
SELECT c.feed,
       CASE WHEN l.latest > c.cursor_date THEN TIMESTAMP '2027-01-04 06:00:00' ELSE c.set_at END AS set_at,
       CASE WHEN l.latest > c.cursor_date THEN strftime(l.latest, '%Y-%m-%d') ELSE c.cursor_text END AS cursor_text,
       CASE WHEN l.latest > c.cursor_date THEN l.latest ELSE c.cursor_date END AS cursor_date,
       CASE WHEN l.latest > c.cursor_date THEN true ELSE c.readable END AS readable
FROM cur c LEFT JOIN latest l ON c.feed = l.feed
