-- Stored cursor rows that are unreadable, repeated, tied or moved back.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH r AS (
  SELECT feed, cursor, set_at, CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) AS cursor_date,
         row_number() OVER (PARTITION BY feed, cursor, set_at) AS copy
  FROM report_cursors
),
t AS (
  SELECT feed, set_at, count(DISTINCT coalesce('v' || cursor, 'null')) AS nvals, max(cursor_date) AS day_max
  FROM r GROUP BY feed, set_at
),
b AS (
  SELECT feed, set_at, nvals,
         max(day_max) OVER (PARTITION BY feed ORDER BY set_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM t
)
SELECT r.feed, r.set_at, r.cursor,
       CASE WHEN r.cursor_date IS NULL THEN 'unreadable'
            WHEN r.copy > 1 THEN 'repeated'
            WHEN b.nvals > 1 THEN 'tie'
            WHEN r.cursor_date < b.before THEN 'moved back' END AS problem
FROM r JOIN b ON r.feed = b.feed AND r.set_at = b.set_at
WHERE problem IS NOT NULL
