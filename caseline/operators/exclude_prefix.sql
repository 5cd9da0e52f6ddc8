-- Each detail row marked by whether its case type lacks the referral prefix.
-- DuckDB SQL over the views cases, case_info, case_fields and report_cursors.
SELECT case_id, case_type, NOT starts_with(lower(case_type), 'henvist til ny ansøgningstype i bom') AS passes FROM case_info
