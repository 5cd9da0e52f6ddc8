-- Each case row marked by whether its trimmed title is not Plansager.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, title, lower(trim(title, ' ')) <> 'plansager' AS passes FROM cases
