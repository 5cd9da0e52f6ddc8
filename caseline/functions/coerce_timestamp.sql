-- Stored cursor texts read as timestamps; unreadable ones null.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT feed, cursor, set_at, try_cast(CASE WHEN regexp_full_match(cursor, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?') THEN cursor END AS TIMESTAMP) AS cursor_ts FROM report_cursors
