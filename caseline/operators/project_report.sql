-- Every case-detail pair cleaned into the five report columns.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT c.case_id,
       trim(c.case_number, ' ') AS case_number,
       CAST(c.case_ts AS DATE) AS case_date,
       trim(i.case_type, ' ') AS case_type,
       replace(coalesce(i.address, ''), '  ', ' ') AS address,
       trim(c.title, ' ') AS title
FROM cases c JOIN case_info i ON c.case_id = i.case_id
