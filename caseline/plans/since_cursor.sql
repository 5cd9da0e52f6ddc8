-- Case rows the byggesager_ugeliste feed's run on 2027-01-04 must consider.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH cur AS (
  SELECT feed, cursor_date FROM (
    SELECT feed, CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) AS cursor_date,
           row_number() OVER (PARTITION BY feed ORDER BY set_at DESC, (CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) IS NOT NULL) DESC,
                              CAST(try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS DATE) DESC NULLS LAST, cursor DESC NULLS LAST) AS rn
    FROM report_cursors
  ) WHERE rn = 1
)
SELECT c.case_id, c.case_ts, cur.cursor_date AS date_from, DATE '2027-01-03' AS date_to
FROM cases c JOIN cur ON cur.feed = 'byggesager_ugeliste'
WHERE c.case_ts >= CAST(cur.cursor_date AS TIMESTAMP) AND c.case_ts <= TIMESTAMP '2027-01-03 00:00:00'
