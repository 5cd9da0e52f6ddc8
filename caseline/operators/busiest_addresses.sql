-- Per registration year, the ten addresses with the most distinct cases.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH k AS (
  SELECT c.case_id, year(c.case_ts) AS year,
         regexp_replace(trim(lower(nfc_normalize(i.address)), ' '), ' {2,}', ' ', 'g') AS address_key
  FROM cases c JOIN case_info i ON c.case_id = i.case_id
  WHERE c.case_ts IS NOT NULL AND i.address IS NOT NULL
),
n AS (
  SELECT year, address_key, count(DISTINCT case_id) AS cases FROM k WHERE address_key <> '' GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY cases DESC, address_key ASC) AS rank FROM n
)
SELECT CAST(year AS INTEGER) AS year, CAST(rank AS INTEGER) AS rank, address_key, cases FROM r WHERE rank <= 10
