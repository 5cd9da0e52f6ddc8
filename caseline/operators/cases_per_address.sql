-- Distinct cases and rows per loosely compared address.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH k AS (
  SELECT case_id, regexp_replace(trim(lower(nfc_normalize(address)), ' '), ' {2,}', ' ', 'g') AS address_key
  FROM case_info WHERE address IS NOT NULL
)
SELECT address_key, count(DISTINCT case_id) AS cases, count(*) AS rows
FROM k WHERE address_key <> '' GROUP BY address_key
