-- Each case row marked by whether its title lacks 'henvist til' followed by 'ansøgningstype'.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, title, NOT (lower(title) LIKE '%henvist til%ansøgningstype%') AS passes FROM cases
