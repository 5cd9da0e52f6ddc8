-- Each feed's current stored cursor.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH r AS (
  SELECT feed, cursor, set_at, CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) AS cursor_date FROM report_cursors
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY feed
    ORDER BY set_at DESC, (cursor_date IS NOT NULL) DESC, cursor_date DESC NULLS LAST, cursor DESC NULLS LAST
  ) AS rn
  FROM r
)
SELECT feed, set_at, cursor AS cursor_text, cursor_date, cursor_date IS NOT NULL AS readable FROM ranked WHERE rn = 1
