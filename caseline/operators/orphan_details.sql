-- Case ids with details or custom fields but no case row.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH ids AS (
  SELECT case_id FROM case_info UNION SELECT case_id FROM case_fields
)
SELECT ids.case_id,
       (SELECT count(*) FROM case_info i WHERE i.case_id = ids.case_id) AS info_rows,
       (SELECT count(*) FROM case_fields f WHERE f.case_id = ids.case_id) AS field_rows
FROM ids
WHERE ids.case_id NOT IN (SELECT case_id FROM cases)
