-- Each case row marked by whether its trimmed title is not the BBR effort title.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, title, lower(trim(title, ' ')) NOT LIKE 'bbr erhvervsindsats' AS passes FROM cases
