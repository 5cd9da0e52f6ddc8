-- All cleaned case-detail rows, one per group equal under the report's comparison.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
WITH cleaned AS (
  SELECT trim(c.case_number, ' ') AS case_number,
         CAST(c.case_ts AS DATE) AS case_date,
         trim(i.case_type, ' ') AS case_type,
         replace(coalesce(i.address, ''), '  ', ' ') AS address,
         trim(c.title, ' ') AS title
  FROM cases c JOIN case_info i ON c.case_id = i.case_id
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY case_date, rtrim(lower(case_number), ' '), rtrim(lower(case_type), ' '),
                 rtrim(lower(address), ' '), rtrim(lower(title), ' ')
    ORDER BY case_number NULLS FIRST, case_date NULLS FIRST, case_type NULLS FIRST, address NULLS FIRST, title NULLS FIRST
  ) AS rn
  FROM cleaned
)
SELECT case_number, case_date, case_type, address, title FROM ranked WHERE rn = 1
